"""Operators for preparing training corpora: filtering, deduplication, mixing, search and tokenisation.

Every operator takes DataFrames and returns DataFrames. Nothing outside this package imports it.
"""
