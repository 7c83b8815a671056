"""Operators that turn a large text corpus into training data for language models.

A document is a row with an integer ``doc_id`` and a ``text`` column. Nothing else in Kentro depends
on this package, and it is the only one that requires the ``llm`` extra.
"""
