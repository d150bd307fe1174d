"""Preparation of text corpora for language-model training.

Every operator takes a DataFrame of documents (an id column and a text column)
and returns a DataFrame keyed by that id, so it runs on any table of texts.
``jobs`` applies each of them to the ``documents`` table of a folder.
"""
