"""Preparing text for training language models: extraction, filtering, deduplication, encoding and sharding.

Each module holds one operator on DataFrames and, last, a function of
(spark, folder) that applies it to a whole table of that folder.  Texts are
handled where Spark put them, in Arrow batches; what has to meet across
documents (counts, matches, fingerprints) is shuffled as narrow rows.
"""
