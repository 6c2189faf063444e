"""Batch jobs that build, merge and validate the tables."""
