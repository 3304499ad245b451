"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames of documents, vectors or web
pages.  ``queries`` applies them to the tables of one data folder.
"""
