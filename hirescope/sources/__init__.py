"""Readers for the raw feed and the lookup tables."""
