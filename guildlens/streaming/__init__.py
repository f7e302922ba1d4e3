"""Structured Streaming jobs: keep the fact tables and dashboards current."""
