"""Corpus preparation for language-model training: extract, filter, deduplicate, mix and pack.

Documents are rows with ``doc_id`` and ``text`` columns. Unless an operator documents otherwise:

- Null text is treated as empty, and long text is not truncated.
- ``doc_id`` may be null or duplicated. Every input row gets a result row, and deduplication keeps
  one of each set of identical rows.
- Empty input produces empty output.
- Other columns may have any name. They are ignored or passed through unchanged, except that a
  column with the same name as an output column is overwritten.
"""
