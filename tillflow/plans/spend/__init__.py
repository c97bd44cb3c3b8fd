"""Jobs that compute spend metrics per buyer."""
