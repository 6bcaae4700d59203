"""SQL templates and batch staging utilities."""
