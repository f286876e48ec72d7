"""Column expressions shared by the operators. Everything here builds JVM-side expressions."""
