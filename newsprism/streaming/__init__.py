"""Structured Streaming versions of the ingest and trend jobs.

Every job reads a message stream or the table of the job before it, applies
the same transforms as its batch counterpart, and writes through a checkpoint
of its own. File sinks log the batches they hold, and the jobs that write
tables by batch skip those already committed, so a restart adds no row twice.
"""
