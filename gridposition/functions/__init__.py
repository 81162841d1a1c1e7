"""Column expressions for timestamps, quantities, money and JSON strings; all run in the JVM."""
