"""Queries that build and explain model inputs."""
