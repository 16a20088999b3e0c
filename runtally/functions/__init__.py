"""Column expressions for text, bytes, timestamps, sequence numbers and exit codes."""
