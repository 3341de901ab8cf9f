"""Structured Streaming jobs: file-stream ingest, streaming fact upsert, ingestion-health monitor.

All run with ``trigger(availableNow=True)`` against a checkpoint on shared
storage, so a stopped job restarts where it left off and a finished one adds
nothing when started again.
"""
