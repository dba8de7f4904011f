"""Output sinks. Every job takes a ``Store``, so it can write to either the file system or a SQL database."""
