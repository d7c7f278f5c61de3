"""Column expressions shared by all jobs. They run in the JVM and never shuffle."""
