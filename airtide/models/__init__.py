"""Training, storage and inference for regression models."""
