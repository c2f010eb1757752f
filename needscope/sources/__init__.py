"""Sources and sinks: Parquet and CSV tables, JSON documents and table stores with atomic commits."""
