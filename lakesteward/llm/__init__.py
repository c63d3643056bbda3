"""LLM training corpus preparation: extraction, filtering, deduplication, mixing and packing.

Operators take documents with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- Each input row produces one output row with all its columns. A result column overwrites an input
  column of the same name; no other name collisions are possible.
- Null text is treated as empty text, and empty input produces empty output.
- Rows with the same id and text are duplicates of one document and get the same result.
- Documents are ordered by id, nulls last.
"""
