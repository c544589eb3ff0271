"""Reusable DataFrame transformations that stay correct and keep partitions balanced on skewed data."""
