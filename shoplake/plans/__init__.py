"""Batch jobs that build and maintain the curated tables."""
