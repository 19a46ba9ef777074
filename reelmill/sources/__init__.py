"""Data sources: Parquet tables, CSV directories, streams and seeded random data."""
