"""Operators: the DataFrame transformations used to build jobs."""
