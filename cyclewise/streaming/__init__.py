"""Structured Streaming ingest and running counts with checkpointed progress."""
