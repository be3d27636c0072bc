"""Column expressions shared by batch and streaming jobs, using only Spark's built-in functions."""
