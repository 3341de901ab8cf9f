"""Composed pipelines (full and incremental builds, history captures) and runnable jobs."""
