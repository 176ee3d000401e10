"""Incremental versions of the batch jobs, built on Structured Streaming."""
