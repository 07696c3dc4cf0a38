"""Data structures and array kernels that run inside Spark tasks on batches of bounded size."""
