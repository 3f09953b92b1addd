"""Spark ML models trained on human-labeled data to reduce paid model calls."""
