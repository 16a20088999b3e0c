"""Audit jobs that record table row counts in a control table."""
