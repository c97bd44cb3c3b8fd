"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. All operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Operators read only the specified columns. Added columns overwrite input columns of the same
  name, and all other columns pass through unchanged.
- IDs may be null or duplicated. Row-level operators return a result for every input row.
"""
