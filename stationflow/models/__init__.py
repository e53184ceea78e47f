"""Training, persistence, scoring and explainability for the stockout models, using MLlib on the full dataset."""
