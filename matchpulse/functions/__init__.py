"""Column expressions shared by the operators; all of them evaluate inside the JVM."""
