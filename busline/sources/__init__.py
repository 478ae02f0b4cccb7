"""Readers for topic tables, broker topics and JSON-lines files."""
