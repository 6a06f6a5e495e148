"""Preparation of text corpora for language-model training: extraction, filtering, deduplication and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Ids may be duplicated or null.
"""
