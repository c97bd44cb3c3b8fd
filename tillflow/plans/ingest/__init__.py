"""Jobs that move records between CSV files, topics and typed tables."""
