"""Structured Streaming jobs that analyse incoming files.

Writes are idempotent: every job saves its results by batch ID, so a batch replayed after a failure
overwrites its own output. Watermarks are not used because notes can arrive months late and must
not be dropped.
"""
