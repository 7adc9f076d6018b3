"""Structured Streaming jobs that keep results current as rows arrive.

Each job reads a table as a stream of arriving files, keeps its progress in a checkpoint folder
and writes through an idempotent sink, so a stopped job resumes where it left off and a replayed
micro-batch neither loses nor double-counts rows. The ``run_*`` functions drive a job until the
currently available input is consumed (``availableNow``) and return the target table.
"""
