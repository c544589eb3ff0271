"""Corpus preparation for language model training: filtering, deduplication, tokenization and sharding.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Ids may be null or duplicated; each row is
treated as a separate document. :mod:`starcast.llm.jobs` applies the operators to the tables in a data directory.
"""
