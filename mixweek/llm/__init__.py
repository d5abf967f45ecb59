"""Operators that prepare text corpora and embeddings for training language models.

Each module holds one operator with its own general interface, and one job of
``(spark, data_dir)`` that applies it to a whole table and returns a digest.
"""
