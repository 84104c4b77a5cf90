"""Operators that turn web pages and raw documents into training data for language models.

Nothing else in the library depends on this package. Unless documented otherwise, operators read only
``doc_id`` and ``text``, which avoids column name collisions, and treat null text as an empty string.
"""
