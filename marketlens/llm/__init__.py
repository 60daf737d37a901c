"""Operators that prepare text, pages and vectors for training language models.

Each module holds one operator as DataFrame functions and the job that
applies it to a folder of tables (``documents``, ``pages``, ``embeddings``).
Nothing else in the library imports this subpackage.
"""
