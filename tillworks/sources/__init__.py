"""Readers for source tables and feeds, and writers for job outputs."""
