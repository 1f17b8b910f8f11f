"""Reusable DataFrame transformations that stay parallel when data is skewed toward one location."""
