"""Strict text-to-number casts for the feed's numeric columns.

Feed numbers arrive as text.  A cell is *missing* when it is NULL, or blank
or the token ``NA`` after trimming spaces.  Otherwise it parses only when the
trimmed text is an optional sign and digits (integers) or an optional sign,
digits and an optional point followed by digits (decimals).  Thousands
separators, currency, letters and ``2.0`` for an integer do not parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# optional sign and 1-18 digits: always fits a signed 64-bit integer
INTEGER_PATTERN = r"\A[+-]?[0-9]{1,18}\z"
# optional sign, digits, optional point with digits
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_text(c: Column | str) -> Column:
    """True for NULL, '' or 'NA' after trimming spaces."""
    t = F.trim(_col(c))
    return t.isNull() | t.isin("", "NA")


def integer_text_ok(c: Column | str) -> Column:
    """True when the trimmed text is an optional-sign integer (NULL input gives False)."""
    return F.coalesce(F.trim(_col(c)).rlike(INTEGER_PATTERN), F.lit(False))


def decimal_text_ok(c: Column | str) -> Column:
    """True when the trimmed text is an optional-sign decimal (NULL input gives False)."""
    return F.coalesce(F.trim(_col(c)).rlike(DECIMAL_PATTERN), F.lit(False))


def strict_bigint(c: Column | str) -> Column:
    """bigint of the trimmed text, NULL unless it is an optional-sign integer."""
    t = F.trim(_col(c))
    return F.when(integer_text_ok(c), t.cast("bigint")).cast("bigint")


def strict_double(c: Column | str) -> Column:
    """double of the trimmed text, NULL unless it is an optional-sign decimal."""
    t = F.trim(_col(c))
    return F.when(decimal_text_ok(c), t.cast("double")).cast("double")
