"""Data sources: the shop's tables, text files and message topics."""
