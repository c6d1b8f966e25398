"""Preparation of text corpora for training language models, as Spark jobs.

Each module holds one operator on DataFrames; ``queries`` applies them to the
tables ``documents``, ``pages``, ``benchmark`` and ``labels`` of a folder.
"""
