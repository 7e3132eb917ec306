"""Text preprocessing for language models: filtering, deduplication, redaction and tokenization.

Operators take documents as a DataFrame with an integer ``doc_id`` column and a ``text`` column.
Unless documented otherwise:

- Null text is treated as an empty string. Each text is processed in full by a single task, which
  needs up to twenty times the text's size in memory.
- Empty input produces an empty result.
- Other columns pass through, but an output column overwrites an input column of the same name.

Nothing outside this subpackage depends on it.
"""
