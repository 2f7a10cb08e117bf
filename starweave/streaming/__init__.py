"""Incremental jobs over arriving order-line and survey files (Structured Streaming)."""
