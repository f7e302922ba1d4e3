"""Readers for landed raw inputs and writers for the stored tables."""
