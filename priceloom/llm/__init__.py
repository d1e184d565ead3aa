"""Operators that prepare text for training language models: filtering, deduplication, search, formatting, mixing.

Nothing else in the library depends on this package. The operators share these conventions:

- Null text is treated as an empty string. Input text is never truncated.
- Offsets are zero-based and measured in code points, and a span's end is exclusive.
- Row-level operators are column functions, so they preserve every row and every other column.
- Table-level operators read only the specified columns, so other columns can't cause name collisions.
"""
