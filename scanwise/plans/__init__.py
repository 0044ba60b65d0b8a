"""End-to-end Spark jobs that read from a source and return a result.

Every job is a function ``job(spark, source, ...)`` that returns a DataFrame. ``source`` is a directory
of Parquet exports, a JDBC URL or a ``sources.extract.Source``. Jobs that store tables take a
``work_dir``, which defaults to a scratch directory kept for the lifetime of the application.
"""
