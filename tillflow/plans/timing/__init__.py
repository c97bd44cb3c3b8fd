"""Event-time jobs: windows, sessions and late purchases."""
