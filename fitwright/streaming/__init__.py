"""Streaming jobs that update results incrementally as Parquet files arrive in an `inbox` directory.

A job restarted with the same `output` resumes where it stopped, with exactly-once semantics.
Late-arriving rows are never dropped.
"""
