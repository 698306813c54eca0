"""The analysis table and the overview, channel and video reports built on it."""
