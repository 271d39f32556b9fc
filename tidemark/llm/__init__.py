"""Operators that prepare text corpora for training language models.

They take a DataFrame of documents with ``doc_id`` and ``text`` columns. The rest of the library
does not depend on this package.
"""
