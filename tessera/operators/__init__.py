"""Reusable DataFrame operators: upserts, quality checks, global ordering, metrics, sampling."""
