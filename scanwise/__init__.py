"""Scanwise builds recommendation tables from a SQL warehouse's catalog and query history.

``functions``  column expressions for SQL text, labels and timestamps
``operators``  DataFrame-to-DataFrame transformations
``sources``    readers and writers for extracts, databases and stored tables
``streaming``  Structured Streaming jobs that keep tables up to date
``plans``      end-to-end jobs that read a source and return a result
"""

__version__ = "0.1.0"
