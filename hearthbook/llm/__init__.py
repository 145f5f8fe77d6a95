"""Text corpus preparation for language model training: filtering, deduplication and token output.

Nothing else in the library depends on this package. Its operators follow these conventions:

* Every row is a document, even if its ``doc_id`` is null or the row is a duplicate.
* Null text is treated as an empty string.
* Operators that add columns overwrite existing columns of the same name and preserve all others.
  Empty input produces empty output.
* Texts are always processed in full. A task handles a few megabytes at a time, or a single text if
  that is larger, so memory usage scales with the longest text, not with partition or group size.
"""
