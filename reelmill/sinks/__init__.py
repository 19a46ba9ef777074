"""Parquet sinks that tolerate interruptions and reruns. They never overwrite or delete files."""
