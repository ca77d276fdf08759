"""NumPy kernels applied to individual Arrow batches, for operations with no Spark built-in."""
