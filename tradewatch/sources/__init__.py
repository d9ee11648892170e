"""Readers and writers for input tables, topics, zones, staged files, models and result tables."""
