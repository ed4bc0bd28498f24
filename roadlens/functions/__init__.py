"""Column expressions used by the analyses; all are built-in Spark functions."""
