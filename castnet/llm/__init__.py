"""Operators that prepare text for training language models.

Each module holds one operator; ``queries.py`` applies them to the documents,
pages and conversations of a folder of tables.
"""
