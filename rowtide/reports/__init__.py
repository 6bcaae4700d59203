"""Read-only reports on topics, payloads, schema files and tables."""
