"""Batch jobs that process raw feeds through the bronze, silver and gold layers."""
