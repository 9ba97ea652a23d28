"""Column expressions for text, dates, money and JSON. All are built-in Spark expressions, not UDFs."""
