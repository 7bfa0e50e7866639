"""Whole jobs: they read tables, run operators and write their output tables."""
