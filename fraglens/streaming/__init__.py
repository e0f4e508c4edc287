"""Incremental per-sample summaries maintained as alignment records land."""
