"""Sensor reports on input readiness, timeliness and cost."""
