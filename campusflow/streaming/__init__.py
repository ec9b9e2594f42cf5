"""Continuous ingestion of newly landed feed files."""

from campusflow.streaming.ingest import ingest_new_files, read_raw

__all__ = ["ingest_new_files", "read_raw"]
