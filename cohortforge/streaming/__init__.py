"""Structured Streaming jobs.

Each job is a :class:`~cohortforge.streaming.runner.Stream`: a streaming DataFrame and a micro-batch
handler. Checkpoints are stored in the warehouse, and every write uses its micro-batch label as an
idempotency key, so a restart neither loses nor duplicates rows.
"""
