"""Payment settlement and card risk reports."""
