"""Column expressions. All run in the JVM, are safe under ANSI mode and are independent of the session time zone."""
