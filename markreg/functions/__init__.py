"""Column expressions shared by the readers, loads and reports."""

from markreg.functions.columns import (
    all_digits,
    bounded_text,
    empty_as_null,
    flag_value,
    holder_key,
    normalized_code,
    register_date,
    row_fingerprint,
)

__all__ = [
    "all_digits",
    "bounded_text",
    "empty_as_null",
    "flag_value",
    "holder_key",
    "normalized_code",
    "register_date",
    "row_fingerprint",
]
