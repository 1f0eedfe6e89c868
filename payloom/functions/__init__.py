"""Native column expressions: each takes columns, returns a column and runs in the JVM."""
