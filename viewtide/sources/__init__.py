"""Readers and writers for the input tables, staged files, the warehouse and databases."""
