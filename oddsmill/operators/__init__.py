"""Reusable DataFrame transformations shared across jobs."""
