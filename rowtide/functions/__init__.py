"""Column expressions and schema conversion."""
