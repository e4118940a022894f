"""Output sinks: Parquet tables, tab-separated files, JSON payloads and the delivery outbox."""
