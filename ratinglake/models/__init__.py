"""Prediction and scoring models trained on review data."""
