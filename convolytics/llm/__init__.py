"""Operators that turn a raw text corpus into training data for language models.

A *document* is a row with an integer ``doc_id`` and a ``text`` column. Each operator selects only
the columns it needs, so extra columns cannot cause name collisions. ``queries`` applies the
operators to a data directory.
"""
