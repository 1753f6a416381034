"""Ingest raw exports into typed tables and validate them for downstream reports."""
