"""File I/O for extracts, stored tables, models, recommendation lists and run logs."""
