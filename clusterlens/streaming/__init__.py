"""Structured Streaming jobs over shipped events and newly arriving log files (``monitors``)."""
