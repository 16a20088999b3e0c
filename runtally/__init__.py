"""Row-count audits, run results and input readiness checks for a data platform, built on PySpark.

``functions`` contains column expressions and ``operators`` contains DataFrame transformations.
``sources`` and ``sinks`` read and write tables. ``plans``, ``streaming`` and ``learning`` compose
them into jobs. Importing these packages does not start a Spark session.
"""
