"""Column expressions for text, dates and JSON payloads. All of them run inside the JVM."""
