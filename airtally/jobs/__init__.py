"""Batch jobs that persist their output: file ingestion, exports and table maintenance."""
