"""Operators that turn a text corpus into training data for language models.

Each takes a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented
otherwise:

- Every row is processed as a document, including duplicates and rows with a null id.
- Null text is treated as an empty string, and long text is never truncated.
- Extra columns pass through, but any that share a name with an output column are overwritten.
- Empty input produces an empty result with the usual schema.
"""
