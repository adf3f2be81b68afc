"""Reusable DataFrame transformations that do not read feeds or write tables."""
