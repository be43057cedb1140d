"""Text corpus preprocessing for LLM training: filtering, deduplication and tokenization.

Nothing else in the library depends on this package. Its operators share these conventions:

* A document DataFrame has an integer ``doc_id`` and a string ``text``. Other columns are allowed.
* Null text is treated as empty, and text is never truncated, regardless of length.
* Operators that add a column overwrite any input column of the same name. Operators that filter
  rows return the input columns unchanged.
* Empty input produces an empty result with the usual output schema.
"""
