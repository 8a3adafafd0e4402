"""Operators for preparing language-model training data.

Each module holds one operator as plain DataFrame functions; ``jobs`` applies
them to the ``documents``, ``embeddings`` and ``pages`` tables of a folder.
"""
