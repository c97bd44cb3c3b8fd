"""Jobs that process the shop's account data."""
