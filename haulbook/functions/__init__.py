"""Column expressions for parsing lines, numbers, dates and file names. All run in the JVM."""
