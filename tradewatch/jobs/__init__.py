"""Schedulable jobs. Each takes storage paths, runs one pipeline stage and reports the result."""
