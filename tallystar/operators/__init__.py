"""Reusable table operators built from DataFrame transformations."""
