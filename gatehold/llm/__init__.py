"""Operators that turn a text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column; null text is treated as empty.
Operators that compare documents first apply ``frames.deduplicate_by_key``. Other columns never
affect results, regardless of name, but are overwritten if they collide with an output column.

Nothing else in the library depends on this package.
"""
