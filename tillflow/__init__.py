"""Batch and streaming Spark jobs that build orders and reports from retail data feeds."""
