"""Stored SQL plans run against the community tables."""
