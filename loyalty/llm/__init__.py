"""Preparation of text corpora for training language models.

Every module holds one operator over DataFrames of documents, conversations or
vectors; :mod:`loyalty.llm.queries` applies them to stored tables.
"""
