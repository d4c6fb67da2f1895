"""Column expressions shared by batch and streaming jobs.  All are JVM-side built-ins."""
