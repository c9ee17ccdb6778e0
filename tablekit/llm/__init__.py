"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface and a short query of
``(spark, root)`` that applies it to the tables in the folder ``root``.
"""
