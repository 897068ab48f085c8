"""Column expression helpers. They take column names and build native expressions that run in the JVM."""
