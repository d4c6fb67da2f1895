"""quarry: PySpark jobs that take raw tables and event logs to evaluated classifiers.

The package is organised by what a module touches:

* ``sources``   - reading and writing tables, CSV files, message logs and metric files.
* ``functions`` - column expressions shared by batch and streaming jobs.
* ``operators`` - DataFrame -> DataFrame building blocks (profiles, association
  statistics, encoders, pairing, count windows, model fitting, metrics).
* ``plans``     - the jobs themselves: each takes ``(spark, source_dir)`` and returns
  a DataFrame over the tables found in ``source_dir``.
* ``streaming`` - Structured Streaming versions of the message-log jobs.
"""

__version__ = "0.1.0"
