"""Structured Streaming jobs: the ingest pipeline, its sinks and stateful streams."""
