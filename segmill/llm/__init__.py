"""Operators that prepare a text corpus for training language models.

A corpus is a table with an integer ``doc_id`` column and a ``text`` column. All operators apply the
same input rules: null text is treated as empty, rows with a null id are ignored, and rows are
deduplicated by id, keeping the lexicographically greatest text. Text is never truncated. Other
columns never affect the result, regardless of their names.
"""
