"""Cluster runtime utilities: size thresholds, a shared scratch directory and concurrency."""
