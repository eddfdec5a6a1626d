"""Operators that turn a raw text corpus into training data for language models.

Each operator takes a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column. Other
columns are ignored regardless of their names, and filters pass them through unchanged.
"""
