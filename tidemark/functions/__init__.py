"""Column expressions for text, time and output formatting. All of them run in the JVM."""
