"""Structured Streaming jobs that incrementally update stored tables.

Each function takes a stream and an output folder and returns a ``StreamJob``. The results are
exact over the whole stream: there is no watermark, so late data is never dropped.
"""
