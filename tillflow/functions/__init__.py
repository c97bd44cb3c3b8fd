"""Column expressions composed from Spark built-in functions, so they run inside the JVM."""
