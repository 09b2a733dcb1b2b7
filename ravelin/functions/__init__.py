"""Column helpers shared by the jobs."""

from ravelin.functions.columns import (
    class_probability,
    epoch_ms_bucket,
    epoch_ms_to_date,
    hash_diff,
    hash_key,
    label_prefix,
    nested_employee,
    ntz_literal,
    register_label_prefix,
    split_part,
    strip_whitespace,
)

__all__ = [
    "class_probability",
    "epoch_ms_bucket",
    "epoch_ms_to_date",
    "hash_diff",
    "hash_key",
    "label_prefix",
    "nested_employee",
    "ntz_literal",
    "register_label_prefix",
    "split_part",
    "strip_whitespace",
]
