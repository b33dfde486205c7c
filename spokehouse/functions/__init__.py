"""Column expressions shared by all jobs. Each one compiles to built-in Spark functions."""
