"""Monthly seller scorecards from messy marketplace feeds, on Apache Spark."""

__version__ = "0.1.0"
