"""Column expressions for forum text that use only built-in Spark functions."""
