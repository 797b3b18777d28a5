"""Operators that prepare a text corpus for training language models.

They read ``doc_id`` and ``text`` and ignore all other columns, regardless of name. Rows with the
same ``doc_id`` and ``text`` are treated as one document, and a null ``doc_id`` is a valid ID.
Nothing else in the library depends on this package.
"""
