"""Inventory ledger analytics and replenishment planning."""
