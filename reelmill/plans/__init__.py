"""Analyses implemented as DataFrame transformations.

Arguments follow a shared naming convention:

- ``titles``: the raw catalog, with all columns as strings.
- ``catalog``: the output of ``cleaning.clean_catalog``.
- ``shows``: the cleaned catalog after ``cleaning.filter_types``.
- ``movies``: the raw movie metadata.
- ``triplets``: rows with ``id``, ``value1`` and ``value2`` columns.
"""
