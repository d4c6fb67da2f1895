"""Jobs: each takes ``(spark, source)`` and returns a DataFrame over the tables in ``source``."""
