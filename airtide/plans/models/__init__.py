"""Queries that train, evaluate and select models."""
