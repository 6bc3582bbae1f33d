"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over DataFrames, and the
job of ``(spark, folder)`` that applies it to the tables of a folder.
"""
