"""Column expressions shared by the operators: labels, casts, dates, rounding."""

from cancelscope.functions.labels import LABEL_RULES, cancel_label
from cancelscope.functions.casts import (
    is_missing_text,
    strict_bigint,
    strict_double,
)
from cancelscope.functions.dates import parse_mdy_date

__all__ = [
    "LABEL_RULES",
    "cancel_label",
    "is_missing_text",
    "strict_bigint",
    "strict_double",
    "parse_mdy_date",
]
