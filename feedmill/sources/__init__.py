"""Data sources: ingestion runs, HTTP requests, landed responses and table snapshots."""
