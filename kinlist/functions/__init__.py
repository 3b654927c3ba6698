"""Column expressions, and the NumPy kernels that tasks run on bounded blocks."""
