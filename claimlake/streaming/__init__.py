"""Structured Streaming jobs: adjudication events and arriving fill files."""
