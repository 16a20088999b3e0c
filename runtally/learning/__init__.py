"""Machine learning jobs trained on historical runs, waits and audits, and tested on held-out accuracy."""
