"""Column expressions shared across operators. All are native Spark expressions."""
