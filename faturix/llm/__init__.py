"""Corpus preparation for language model training: filtering, deduplication, tokenization and packing.

Operators take a DataFrame of documents with ``doc_id`` and ``text``. They select only the columns they
need, so extra columns never collide with their output. Nothing else in the library depends on this package.
"""
