"""Column expressions for the warehouse's file formats and data types. All of them run in the JVM."""
