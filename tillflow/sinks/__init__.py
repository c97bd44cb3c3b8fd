"""Output sinks: append-only folders, keyed tables, databases and the console."""
