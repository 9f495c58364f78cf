"""Synthetic feeds of any size, with a known number of injected defects."""
