"""Operators that turn crawled pages and raw documents into training data for language models.

Documents are rows with a ``text`` column and, where an operator requires them, an integer
``doc_id`` and a ``source``. Pages have ``page_id``, ``url`` and ``html`` columns. Unless documented
otherwise, every operator follows this contract:

- It returns every input row, including duplicates and null IDs, with its result columns added.
  Other columns pass through. An input column with the same name as a result column is replaced.
- Null text is treated as an empty string, and text is never truncated, regardless of length.
- Empty input produces an empty result with the usual schema.
- The result does not depend on row order or partitioning.

Nothing else in the library imports this package.
"""
