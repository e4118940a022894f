"""Completeness and consistency checks for the source tables and their extracts."""
