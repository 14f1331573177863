"""Prepare text corpora for language model training: filter, deduplicate, mix, format and pack.

The operators take and return DataFrames. ``queries`` applies each to a directory of tables.
"""
