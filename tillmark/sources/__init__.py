"""Schemas and readers for the raw source tables."""
