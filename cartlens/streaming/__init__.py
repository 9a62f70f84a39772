"""Structured Streaming jobs that keep cleaned logs and running reports up to date."""
