"""Column-level helpers built entirely from native Spark expressions."""
