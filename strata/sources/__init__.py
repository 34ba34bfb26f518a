"""Table readers, ingest jobs and committed-table sinks."""
