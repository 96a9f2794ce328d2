"""Whole jobs: each reads the shop's tables from a folder and returns a result DataFrame."""
