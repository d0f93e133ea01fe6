"""Text corpus preprocessing for language model training.

Operators take documents as a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, they all follow these rules:

- Null text is treated as empty, and a null ``doc_id`` or ``source`` is treated as a regular value.
- Texts are processed without truncation, regardless of length.
- Duplicate rows each produce their own output row, and empty input produces empty output.
- Reports read only the columns they reference. Filters pass every column through unchanged.
"""
