"""Feature drift detection and retraining decisions."""
