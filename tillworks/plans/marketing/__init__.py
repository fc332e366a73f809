"""Campaigns and experiments."""
