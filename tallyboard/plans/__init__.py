"""Batch jobs: each validates its input, composes operators and writes to a caller-specified directory."""
