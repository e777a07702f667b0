"""Data ingestion: raw uploads, validation, type conversion and source profiling."""
