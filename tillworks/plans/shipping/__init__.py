"""Parcel shipping and delivery analytics."""
