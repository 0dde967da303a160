"""Operators that prepare text corpora for training language models.

Each module holds one operator on a table of documents (``doc_id``, ``text``
and any further columns) and takes and returns DataFrames. ``queries`` applies
them to the tables of a folder. Nothing outside this package imports it.
"""
