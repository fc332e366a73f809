"""Product, pricing and promotion jobs."""
