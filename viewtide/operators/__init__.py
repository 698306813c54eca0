"""Reusable DataFrame transformations for ordering, merging, validation and search."""
