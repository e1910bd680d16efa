"""Column expressions for text, timestamps and JSON records."""
