"""Operators that turn a crawl into training data for a language model.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators that add columns overwrite existing
columns of the same name and pass all others through, regardless of name. No other part of the library depends on
this package.
"""
