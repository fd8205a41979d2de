"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame of documents with ``doc_id`` and ``text`` and handles edge cases the same way:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Rows with a null ``doc_id`` are ignored.
- Rows are deduplicated by ``doc_id``, keeping the lexicographically greatest text.
- Extra columns are ignored, regardless of their names.
- Empty input produces an empty result with the usual output schema.
"""
