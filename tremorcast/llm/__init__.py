"""Text corpus preprocessing for language-model training.

Operators take DataFrames of *documents* with an integer `doc_id` and a `text` column. Null text is
treated as empty. Extra columns are ignored or passed through unchanged, regardless of their names,
and empty input produces empty output. Nothing outside this subpackage depends on it.
"""
