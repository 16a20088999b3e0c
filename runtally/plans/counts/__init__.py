"""Reports on the audit history stored in the control table."""
