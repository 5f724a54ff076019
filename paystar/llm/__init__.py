"""Operators for preparing language-model training data from document tables.

Each module holds one operator that takes and returns DataFrames. ``queries`` applies them
to whole tables. Nothing outside this package imports it.
"""
