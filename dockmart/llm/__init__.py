"""Preparation of text and embeddings for language-model training, as Spark jobs.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies
them to the stored tables. Nothing else in the library imports this package.
"""
