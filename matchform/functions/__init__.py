"""Column expressions: each takes columns and returns a column, and runs inside the JVM."""
