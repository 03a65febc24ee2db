"""Analytical DataFrame transformations and their shared helpers."""
