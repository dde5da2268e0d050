"""Operators that prepare text corpora for training language models.

Each module holds one operator over plain DataFrames.  ``text``, ``sketch``,
``components`` and ``storage`` are the helpers they share.
"""
