"""Operators that prepare a text corpus for training language models.

All operators read the columns `doc_id` (an integer) and `text`, and follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty DataFrame with the usual output schema.
- Extra columns are passed through regardless of name, unless an output column of the same name replaces them.
- Per-document operators return every row, including duplicates and rows with a null id.
- Cross-document operators deduplicate by id, keeping the row with the lexicographically greatest
  text. Rows with a null id are excluded from comparison and returned unchanged.
"""
