"""Readers for stored tables and vendor landing text."""
