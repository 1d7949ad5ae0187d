"""Preparing text corpora for language-model training: scans, deduplication, mixing and packing.

Every operator takes a DataFrame of documents and returns a DataFrame. Modules hold one
operator each, with the query that applies it to the table ``documents`` at the end.
Unless a docstring says otherwise, a null text counts as an empty one, rows may repeat,
columns that an operator does not use are ignored, and an empty table gives an empty result.
"""
