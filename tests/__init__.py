"""Tests for the library, using small synthetic datasets and the shared tables."""
