"""Structured Streaming versions of the pairing, archive, lineage and page-view jobs.

Each function takes a streaming DataFrame and the folders to write, starts the query with a
checkpoint location and returns the ``StreamingQuery``. A stopped query resumes from its
checkpoint without losing or repeating output. Readers of the written tables sit beside the
writers.
"""
