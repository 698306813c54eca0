"""Batch jobs that read, validate and write data at the given paths."""
