"""Jobs that ingest raw exports into typed tables."""
