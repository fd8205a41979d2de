"""Column expressions shared by all domains. All of them run inside the JVM."""
