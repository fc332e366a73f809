"""PySpark jobs and skew-resistant operators for e-commerce data."""
