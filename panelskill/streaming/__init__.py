"""Incremental jobs that keep stored results current as forecast files land.

Each job is a Structured Streaming query over a folder where new files land.
Progress (which files were read) lives in the query's checkpoint, so a stopped
job resumes where it left off.  Stored results are written through
``commits.CommitLog``: every micro-batch writes new files and then records
them under its batch number, so a batch replayed after a failure is skipped
and half-written output is never read.
"""
