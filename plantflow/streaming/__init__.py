"""Structured Streaming jobs: sources, per-batch state, exact-watermark operators, joins and
exactly-once outputs."""
