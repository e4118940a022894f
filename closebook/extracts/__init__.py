"""Extracts that transform ``ExtractInputs`` into typed rows. Writing output is handled by ``closebook.plans``."""
