"""Product sales analytics jobs."""
