"""Web traffic analytics: audience, visitor behaviour and site performance."""
