"""Reports, currency translations, estimates and models for period-close review."""
