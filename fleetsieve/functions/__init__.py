"""Column expressions. Each is built from Spark functions and runs in the JVM."""
