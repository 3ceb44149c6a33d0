"""The arithmetic inside tasks, on one chunk of texts, one shard or one value at a time."""
