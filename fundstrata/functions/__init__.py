"""Column expressions shared by all jobs. All of them run inside the JVM."""
