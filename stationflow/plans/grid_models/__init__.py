"""Data splits, baselines, training, explainability and live scoring for the 15-minute grid models."""
