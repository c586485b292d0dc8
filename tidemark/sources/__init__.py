"""Scans of the event tables, raw text lines, CSV and topic messages."""
