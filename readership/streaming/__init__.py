"""Structured Streaming jobs that keep the analyses current while the log arrives."""
