"""Operators that prepare a text corpus for training language models.

Documents are rows with a ``doc_id`` and a ``text``; embeddings are rows with a ``vec_id`` and a
vector. Operators that return their input rows pass all other columns through, and added columns
overwrite existing columns of the same name. Nothing else in the library depends on this package.
"""
