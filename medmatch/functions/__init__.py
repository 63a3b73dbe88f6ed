"""Column-expression helpers. Each returns a Column that stays inside the JVM."""
