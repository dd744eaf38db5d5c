"""Prepare text corpora for language-model training: filter, deduplicate, mix, pack and search.

The operators take DataFrames with ``doc_id`` and ``text`` columns, or ``vec_id`` and ``embedding``
columns. Extra input columns are allowed: operators that add columns overwrite existing columns of
the same name, and the others ignore columns they do not use.
"""
