"""Batch jobs that compose operators and models, and read and write tables."""
