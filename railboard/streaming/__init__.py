"""Structured Streaming jobs: message topics in, stored tables out, via ``foreachBatch``."""
