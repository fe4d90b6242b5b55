"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames and a job of ``(spark, folder)``
that applies it to a whole table of a folder.
"""
