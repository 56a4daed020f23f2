"""Feature engineering, training, scoring and persistence for the anomaly and fraud models."""
