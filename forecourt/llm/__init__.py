"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column.
Unless documented otherwise, they handle edge cases as follows:

- Null text is treated as an empty string. A null ``doc_id`` is a valid id and sorts first.
- Rows with the same id but different text are distinct documents, ordered by text hash.
- Rows with the same id and text are *duplicate rows*; per-document results have a row for each.
- Other columns are never read, so their names cannot collide. Filters pass them through unchanged.
- Texts are never split, so each text must fit in a single task's memory.
- Empty input produces an empty result with the usual schema.
"""
