"""Batch jobs that write their results: full runs from files, and incremental loads."""
