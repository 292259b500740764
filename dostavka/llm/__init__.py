"""Operators that prepare text corpora for training language models.

Each module holds one operator (a function of DataFrames with its own parameters) and a thin
job of ``(spark, folder)`` that runs it over a whole table. Nothing outside this package
imports it.
"""
