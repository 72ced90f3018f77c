"""Idempotent jobs that apply incremental batches to stored tables."""
