"""Column-expression helpers; all of them stay inside the JVM (no Python UDFs)."""
