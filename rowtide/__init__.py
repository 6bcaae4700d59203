"""Keep tables up to date from streams of JSON messages."""
