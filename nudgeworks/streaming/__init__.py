"""Streaming entry points. Each job watches a directory of Parquet files and keeps its outputs up to date.

If ``every`` is unset, a job processes the available data and returns its output; the next call with the same
checkpoint resumes from there. With a trigger interval such as ``"1 minute"``, it runs until stopped. No job
uses a watermark, because late data must be processed no matter how late it arrives.
"""
