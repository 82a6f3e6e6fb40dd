"""Column expressions that run inside the JVM, whatever the session time zone and ANSI mode."""
