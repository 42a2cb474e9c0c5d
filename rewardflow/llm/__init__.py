"""Preparing a text corpus for language-model training, on Spark DataFrames.

Every operator takes a DataFrame with the columns ``doc_id`` and ``text`` (others are
ignored unless stated) and works on whole texts. ``queries`` applies the operators to
the ``documents`` table of a dataset folder.
"""
