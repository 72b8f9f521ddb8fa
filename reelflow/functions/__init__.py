"""Column expressions shared by the operators. All run JVM-side (no Python UDF)."""
