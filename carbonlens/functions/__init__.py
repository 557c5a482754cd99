"""Column expressions for cleaning names and reading numbers."""
