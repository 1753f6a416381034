"""Operators that turn a table of documents into training data for language models.

A documents table has an integer ``doc_id`` column, a ``text`` column and optionally others. Unless
an operator documents otherwise, null text is treated as empty, text is never truncated, and empty
input produces empty output. Added columns overwrite input columns of the same name, and all other
columns pass through unchanged.
"""
