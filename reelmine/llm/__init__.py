"""Text corpus preprocessing for language-model training. Nothing else in the library depends on this package.

Documents are DataFrames with ``doc_id`` and ``text`` columns. Unless documented otherwise, an operator preserves all
input rows and columns and adds its output columns, overwriting any existing column of the same name.
Temporary columns never overwrite input columns. Empty input produces an empty result.
"""
