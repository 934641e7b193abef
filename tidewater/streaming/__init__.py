"""Structured Streaming forms of the continuous jobs.

Aggregating streams run in update mode and write every micro-batch's changed
rows to a changelog folder, one sub-folder per batch id; a reader keeps the
latest version of each key.  Replaying a batch after a failure overwrites its
own sub-folder, so the changelog is exactly-once, and state is still bounded
by the watermark.
"""
