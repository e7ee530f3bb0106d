"""Operators that turn a corpus of documents into training data for language models.

Each operator takes a DataFrame with `doc_id` and `text` and ignores all other columns, regardless of
name. Null text is treated as empty. Nothing else in the library imports this package.
"""
