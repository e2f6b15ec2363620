"""Text preprocessing for language model training: extraction, filtering, deduplication and packing.

The operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise,
they handle edge cases the same way:

* Each input row produces one output row and keeps all its columns. An input column with the same
  name as an output column is overwritten.
* Null text is treated as an empty string, and invalid UTF-8 as the replacement character.
* Rows with the same ``doc_id`` and ``text`` are one document and all receive the same result. Rows
  that share only a ``doc_id`` are separate documents. A null ``doc_id`` sorts last.
* Texts are read in full regardless of length, and an empty input produces an empty output.
"""
