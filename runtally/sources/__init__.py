"""Readers for the platform's tables, the catalog and directories of raw log files."""
