"""Long-running Structured Streaming jobs: the poller, the archive, and the live views updated from the topic."""
