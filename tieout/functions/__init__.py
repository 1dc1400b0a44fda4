"""Column expressions and small helpers on frames. All are made of built-in functions and run in the JVM."""
