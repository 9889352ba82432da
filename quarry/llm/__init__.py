"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface; ``queries``
applies every operator to the stored tables and reduces its output to the
columns that downstream jobs compare.  Nothing outside this package imports it.
"""
