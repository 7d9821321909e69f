"""Structured Streaming jobs that update tables incrementally.

Rows may be duplicated or arrive arbitrarily late, and late data must not be dropped, so no watermark is used. The
resulting unbounded state is stored in Parquet tables instead of the executors' state stores. Each job writes its
checkpoint to its output directory and resumes from it when restarted with the same directory.
"""
