"""Column expressions. All run in the JVM except the two HTML lookups, which run in Python."""
