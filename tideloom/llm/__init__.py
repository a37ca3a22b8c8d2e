"""Operators that prepare a text corpus for training a language model.

All operators handle edge cases as follows, and each documents any additional rules:

- Null text is treated as an empty string, and text is never truncated, regardless of length.
- An empty input DataFrame produces an empty DataFrame with the usual output schema.
- An operator that adds columns overwrites input columns with the same names and leaves all others unchanged.
"""
