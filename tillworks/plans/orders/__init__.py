"""Reports on the wholesale order book."""
