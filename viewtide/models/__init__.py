"""Spark ML models trained on the video catalog and its metric history."""
