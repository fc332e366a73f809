"""Ingestion jobs that validate raw feeds and write them to tables."""
