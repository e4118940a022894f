"""Schemas and readers for the accounting source tables."""
