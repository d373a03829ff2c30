"""Spark jobs that turn a web shop's change feeds and click events into curated tables, reports and models."""

__version__ = "0.1.0"
