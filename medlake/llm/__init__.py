"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame with
the operator's own parameters, and the query that applies it to a corpus folder.
``corpus`` reads the tables, ``text`` splits texts into words inside Arrow
batches, and ``graph`` joins links into groups.
"""
