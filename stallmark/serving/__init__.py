"""Serving layer for the scorecard: export, strict load, change feed and the current summary."""
