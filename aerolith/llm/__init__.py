"""Operators that prepare text corpora for language-model training.

Each module holds one operator (a function from DataFrames to a DataFrame) and one job that
applies it to the tables of a folder. Texts are handled as UTF-8 bytes; a null text counts as
empty, only ``doc_id`` and ``text`` are read from a document table, and any further columns,
whatever their names, are ignored.
"""
