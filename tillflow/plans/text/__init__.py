"""Plain-text jobs: copying, filtering, routing and counting lines."""
