"""Readers for live or recorded data from the three source systems."""
