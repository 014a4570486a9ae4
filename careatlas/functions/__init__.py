"""Column expressions. All use Spark built-ins, so they run in the JVM and also work on streaming DataFrames."""
