"""Batch jobs that persist their results. Every job is safe to interrupt at any point and rerun."""
