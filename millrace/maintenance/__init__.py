"""Batch write jobs: file ingestion, upserts, retention, derived tables and republishing."""
