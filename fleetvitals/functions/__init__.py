"""Column expressions. None of them requires a shuffle, and all except the CSV readers run in the JVM."""
