"""Structured Streaming jobs over the monthly landing-file stream."""
