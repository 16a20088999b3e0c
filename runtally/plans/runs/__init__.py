"""Results, failure diagnostics and schedule adherence for command runs."""
