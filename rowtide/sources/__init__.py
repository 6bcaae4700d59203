"""Sources of messages and staged batches, and brokers for publishing records."""
