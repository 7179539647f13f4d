"""Structured Streaming jobs over rating rows and text files landing in a folder."""
