"""NumPy kernels that the corpus operators apply to a single bounded batch of rows."""
