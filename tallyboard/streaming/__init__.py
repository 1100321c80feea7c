"""Structured Streaming jobs that incrementally update stored usage tables and leaderboards."""
