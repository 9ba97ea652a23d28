"""Upsert strategies for daily batches of keyed records."""
