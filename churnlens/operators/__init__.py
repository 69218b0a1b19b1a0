"""Operators: per-user features, usage images, sampling, evaluation, models."""
