"""Column expressions for parsing, formatting, deterministic sampling and distances. All run inside the JVM."""
