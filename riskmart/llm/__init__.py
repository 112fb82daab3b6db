"""Prepare a text corpus for training a language model: filter, deduplicate, mix and pack it.

Unless an operator states otherwise, a documents table has ``doc_id`` (long) and ``text`` (string) columns, and:

- null text is treated as empty, and text is never truncated;
- ``doc_id`` may be null or duplicated, and each input row gets its own result;
- other columns are ignored or passed through unchanged, regardless of their names;
- empty input produces an empty result with the usual schema;
- results are independent of row order and partitioning.

Intermediate results are written to ``spark.checkpoint.dir``, so losing an executor only reruns its tasks. Inputs
are scanned more than once: pass materialized tables rather than long or non-deterministic query plans.
"""
