"""Column expressions shared by the jobs: strict number parsing, epoch-aligned
time arithmetic and text rendering.  All are built-in Spark expressions."""
