"""Structured Streaming jobs over register files arriving in a folder."""
