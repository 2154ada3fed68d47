"""Column expressions shared by batch and streaming operators. All of them run in the JVM."""
