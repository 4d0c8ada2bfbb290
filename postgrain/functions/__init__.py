"""Column expressions shared by the operators.  All of them are native Spark
expressions, so they stay in the JVM and inside whole-stage code generation
wherever Spark supports it."""
