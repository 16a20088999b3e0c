"""Decoding, ingestion, search and validation of command logs."""
