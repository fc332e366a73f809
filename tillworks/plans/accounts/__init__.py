"""Account master data, identity resolution and customer value."""
