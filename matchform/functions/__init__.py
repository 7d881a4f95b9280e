"""Column builders (JVM-side expressions) and the one name-key pandas UDF."""
