"""Idempotent writers that can be rerun or interrupted without losing or duplicating rows."""
