"""Readers of the stored tables and parsers of landed API payloads."""
