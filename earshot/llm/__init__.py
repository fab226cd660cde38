"""Operators that turn raw documents and web pages into training data for language models.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column; pages have ``page_id, url, html``.
All operators treat null text as empty, return an empty result for empty input, and tolerate extra columns
with any name. ``queries`` applies each operator to a directory of tables.
"""
