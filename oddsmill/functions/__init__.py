"""Column expressions for the exchange's number, time and hex formats. All of them run inside the JVM."""
