"""Fitted models and their evaluation metrics."""
