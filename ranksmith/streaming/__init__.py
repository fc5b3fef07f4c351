"""Structured Streaming jobs: text lines arriving as files (or on a socket)
counted per micro-batch and written idempotently per batch."""
