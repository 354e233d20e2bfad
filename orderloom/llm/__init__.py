"""Text preprocessing for language model training: deduplication, filtering, scoring, search and data mixing.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise, they
return every row, including duplicates, with output columns added. Other columns pass through regardless of name, except
that an output column overwrites an input column of the same name. Empty input produces an empty result.

Nothing else in the library depends on this package.
"""
