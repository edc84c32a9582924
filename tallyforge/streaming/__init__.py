"""Structured Streaming jobs that read from file sources.

Each job checkpoints to its output directory and writes micro-batches idempotently by batch ID, so it can be
stopped at any time and restarted without losing or duplicating rows.
"""
