"""Operators that prepare a text corpus for training language models.

Each module defines one operator, a function from DataFrames to a DataFrame; `queries` applies them
to the tables of a corpus folder. Nothing outside this package depends on it.
"""
