"""Preparing text collections for language-model training.

Each module holds one operator over a table of documents (``doc_id`` long,
``text`` string, and where named ``source`` string). Operators select only the
columns they need, so further columns never clash. ``jobs`` runs them on the
tables of a folder.
"""
