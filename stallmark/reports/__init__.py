"""Business reports built from the scorecard, the summary or the silver tables."""
