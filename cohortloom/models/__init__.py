"""Model training, comparison, persistence and inference."""
