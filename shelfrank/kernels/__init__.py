"""NumPy kernels that a task runs on a single tile of bounded size. Spark partitions the data into tiles."""
