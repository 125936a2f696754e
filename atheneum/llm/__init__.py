"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this subpackage.  Every operator takes
DataFrames and returns DataFrames; ``jobs`` holds one ready-made job per
operator over the shared tables.
"""
