"""Text preprocessing for language model training: filtering, deduplication, tokenization and archives.

Every operator takes a DataFrame of documents with ``doc_id`` and ``text``, and follows these conventions:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- A null ``doc_id`` is a valid ID and sorts last. Rows with the same ID but different text are
  distinct documents. Each operator documents how it handles exact duplicate rows.
- Other columns are ignored or passed through unchanged, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""
