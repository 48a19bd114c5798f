"""Structured Streaming jobs.

Each job processes the available files and returns its table, or keeps running if given a
``poll_interval``. Its checkpoint is stored in its output directory, so a later run on that
directory resumes from it. Rows may arrive weeks late and must still be counted, so no job sets a
watermark. Writes are idempotent: each is keyed by its micro-batch ID (``step``), so a replayed
micro-batch replaces its earlier attempt.
"""
