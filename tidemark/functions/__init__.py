"""Column expressions used across the library. Every function returns a Spark ``Column``."""
