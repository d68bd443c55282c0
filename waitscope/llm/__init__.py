"""Operators that turn a text corpus into training data for language models.

A corpus is a DataFrame with an integer `doc_id` and a string `text`. Operators that annotate
documents return `doc_id` plus their own output columns. Operators that filter or repeat documents
preserve the input columns, regardless of their names. Only `mixing` treats rows with the same id,
source and text as duplicates.

The rest of the library does not depend on this package.
"""
