"""Preparing text corpora for language-model training.

Each module holds one operation on a table of documents (or messages, or vectors): the
operation itself, which takes and returns DataFrames, and a query function that applies it
to the tables of a data folder.
"""
