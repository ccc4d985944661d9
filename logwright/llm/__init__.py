"""Operators that turn a text corpus into training data for language models.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` and come in two kinds. A
*report* returns ``doc_id`` plus its own output columns and ignores all other input columns. A
*filter* preserves the input columns. In both cases, extra input columns cannot collide with
intermediate columns, whatever their names. Empty input yields an empty result with the usual
schema, and texts are never truncated. Each operator documents how it handles nulls, ties and
duplicate rows.
"""
