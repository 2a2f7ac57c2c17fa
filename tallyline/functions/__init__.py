"""Column expressions for text, money and time, using only Spark built-in functions."""
