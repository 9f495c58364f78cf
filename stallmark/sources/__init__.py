"""Readers and writers for CSV folders, feed archives, catalog tables and shared scratch space."""
