"""Structured Streaming jobs over the vendor spool."""
