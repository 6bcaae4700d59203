"""The streaming consumer and its micro-batch writers."""
