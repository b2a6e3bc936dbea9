"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, an operator reads only the `doc_id` and `text` columns. All other columns,
regardless of name, are ignored by reporting operators and passed through by filtering operators.
Empty input produces empty output. Nothing else in the library depends on this package.
"""
