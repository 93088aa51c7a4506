"""Training, comparison, registration and inference for regression models."""
