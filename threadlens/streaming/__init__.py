"""Structured Streaming jobs: keep stores and activity tables current from
continuous feeds of fetches and archive dumps."""
