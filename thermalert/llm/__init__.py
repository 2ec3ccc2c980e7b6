"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface on DataFrames and a
query function of ``(spark, base_dir)`` that applies it to a whole table.
"""
