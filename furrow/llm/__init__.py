"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames and the job that applies it to a
folder of Parquet tables (``documents``, ``pages``, ``benchmark``, ``labels``).
Nothing else in the library imports this package.
"""
