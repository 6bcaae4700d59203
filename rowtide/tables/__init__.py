"""Table implementations that jobs read from and write to."""
