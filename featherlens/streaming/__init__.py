"""Structured Streaming jobs that keep the reports current as entry changes arrive."""
