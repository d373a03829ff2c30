"""Reusable DataFrame transformations. None of them sends all rows of a key to a single task."""
