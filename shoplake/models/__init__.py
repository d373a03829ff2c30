"""Scoring, segmentation, recommendation and forecasting models trained on historical shop data."""
