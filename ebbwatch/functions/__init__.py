"""Column expressions shared by the operators. Everything here is evaluated in the JVM."""
