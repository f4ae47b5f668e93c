"""Preparation of text corpora for language-model training: filtering, deduplication, mixing, encoding.

Operators take DataFrames and return DataFrames keyed by document, so a caller
joins a decision back to whatever other columns the documents carry.  Heavy
per-byte work runs as numpy code over Arrow batches inside Spark tasks; all
grouping and joining is left to Spark.
"""
