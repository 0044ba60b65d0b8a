"""Structured Streaming jobs that incrementally update stored tables.

Log rows may be restated weeks later, so no job sets a watermark or drops late data. State that
grows with the log is therefore kept in stored tables rather than in Spark's state store. Each job
keeps its checkpoint and its tables together in one folder, and resumes from there.
"""
