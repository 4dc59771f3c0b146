"""Column expression builders that take column names or SQL expressions as arguments."""
