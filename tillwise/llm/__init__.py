"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents (or web pages) and
works on whole texts; ``queries`` applies them to a folder of tables.
"""
