"""Jobs that fit models to historical data."""
