"""Column expressions. Each is composed of Spark built-ins, so rows never leave the JVM."""
