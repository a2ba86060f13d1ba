"""Operators that turn web pages and documents into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column; pages have a ``page_id``
and a ``url`` or ``html`` column. Reporting operators return only the id and their computed columns,
while filtering and rewriting operators return the input columns. Additional input columns can
therefore have any name without causing collisions.
"""
