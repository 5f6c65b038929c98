"""Preparation of large text corpora for model training.

Each module holds one operator over DataFrames of documents, pages or vectors;
``jobs`` applies them to a folder of tables. Nothing outside this package uses it.
"""
