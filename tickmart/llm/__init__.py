"""Text corpus preprocessing for language-model training. Nothing else in the library depends on this package.

All operators read documents with ``doc_id`` and ``text`` columns and handle edge cases consistently: null
text is treated as empty, rows with a null ``doc_id`` are dropped because they cannot be referenced, text
is never truncated, and an empty input table produces an empty result.
"""
