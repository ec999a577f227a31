"""Column expressions used across the library (all built-in Spark functions)."""
