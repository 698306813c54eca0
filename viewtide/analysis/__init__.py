"""Analyses of publication trends, audiences, counter histories, tags and data collection."""
