"""Structured Streaming jobs over the band feed and the submissions.

Every job reads files as a stream, keeps its progress in a checkpoint folder and writes
its outputs idempotently per micro-batch (a replayed batch overwrites exactly what it
wrote before), so a job stopped at any point and restarted with the same folders neither
loses nor double-counts a record.
"""
