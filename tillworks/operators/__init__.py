"""Generic DataFrame transformations, independent of the shop's table schemas."""
