"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames of documents, vectors or chat
turns; `queries` applies them to a folder of source tables.
"""
