"""Backfills that replay archived source tables through the streaming jobs to rebuild history."""
