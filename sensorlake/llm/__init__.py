"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with the columns ``doc_id`` and ``text``. Unless
documented otherwise, they all handle edge cases the same way:

- Null text is treated as empty, and long texts are never truncated.
- Rows may be duplicated, and ``doc_id`` may be null or non-unique. A document is identified by the
  composite key of id and text, and every input row produces its own output row.
- Empty input yields empty output with the usual schema.
- Other columns are never read. Columns added by an operator overwrite input columns of the same
  name. Operators that only filter rows leave all columns unchanged.
"""
