"""Batch jobs that read input paths and persist their results."""
