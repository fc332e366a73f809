"""Shop sales: the fact table, revenue reports and market basket analysis."""
