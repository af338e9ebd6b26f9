"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer `doc_id` and a string `text` column.
Unless documented otherwise:

- Null text is treated as empty, and text is never truncated.
- Words are delimited by ASCII whitespace (space, and tab through carriage return).
- Each input row produces one output row, including duplicates and rows with a null `doc_id`.
- Empty input produces an empty result with the usual schema.
- Extra columns are ignored. If passed through, they are overwritten by same-named result columns.
"""
