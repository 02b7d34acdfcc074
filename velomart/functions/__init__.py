"""Column-level building blocks: time rules, text checks and the envelope format."""
