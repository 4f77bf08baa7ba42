"""Column expressions for cleansing text, JSON, monetary amounts and timestamps. All of them run in the JVM."""
