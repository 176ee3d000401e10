"""Column expressions for text, numbers, timestamps and vectors."""
