"""Column-level functions built from Spark built-ins (JVM-side, codegen-friendly)."""
