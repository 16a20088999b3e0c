"""Lineage of results and failures through the task dependency graph."""
