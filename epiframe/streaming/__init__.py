"""Structured Streaming jobs: the extract read as a stream, cleaned, loaded and aggregated."""
