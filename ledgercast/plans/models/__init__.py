"""Training, tuning, registration and promotion of the outflow models with MLlib."""
