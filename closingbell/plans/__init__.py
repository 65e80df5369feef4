"""Scheduled jobs: each reads the stored tables under a root and returns its result."""
