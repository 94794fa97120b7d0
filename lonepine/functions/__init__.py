"""Column expressions that use only Spark built-in functions and run in the JVM."""
