"""Operators that turn a raw text corpus into training data for language models.

Documents require ``doc_id`` and ``text``, vectors ``vec_id`` and ``embedding``, and pages ``html``. Extra
columns are allowed, but are overwritten if they share a name with an output column.
Nothing outside this subpackage depends on it.
"""
