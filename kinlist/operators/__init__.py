"""Recommender operators. Each takes and returns DataFrames and processes all segments at once."""
