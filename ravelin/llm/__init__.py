"""Operators that turn a raw text corpus into training data: deduplication at line, passage and
document level, quality filtering, source mixing, tokenization, packing and web archives.

Nothing outside this subpackage imports it. `reports` holds ready-made jobs (spark, data_dir) over
the `documents`, `pages` and `labels` tables.
"""
