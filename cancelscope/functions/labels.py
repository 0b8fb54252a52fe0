"""The cancellation label: which delivery statuses count as a cancelled order.

Three matching rules are in use and they disagree on statuses such as
``Failed`` or ``Cancellation requested``, so each report names its rule.
All rules lower-case the status and look for substrings anywhere in it; a
NULL status is never cancelled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substrings that mark a status as cancelled, per rule.
LABEL_RULES: dict[str, tuple[str, ...]] = {
    # the analysis rule: whole words for a cancelled, failed or rejected order
    "words": ("cancelled", "canceled", "failed", "rejected"),
    # the SQL report rule: word stems, so "Cancellation requested" counts
    "stems": ("cancel", "fail", "reject"),
    # the high-loyalty report rule: only cancellations
    "cancel_only": ("cancel",),
}


def cancel_label(status: Column | str, rule: str = "words") -> Column:
    """0/1 integer label of a delivery status under ``rule``; NULL gives 0."""
    if rule not in LABEL_RULES:
        raise ValueError(f"unknown label rule {rule!r}; use one of {sorted(LABEL_RULES)}")
    s = F.lower(F.col(status) if isinstance(status, str) else status)
    hit = None
    for word in LABEL_RULES[rule]:
        term = s.contains(word)
        hit = term if hit is None else (hit | term)
    return F.when(F.coalesce(hit, F.lit(False)), F.lit(1)).otherwise(F.lit(0)).cast("int")


def label_sql(status: str, rule: str = "words") -> str:
    """The same label as a SQL expression, for SQL written by hand."""
    words = LABEL_RULES[rule]
    cond = " OR ".join(f"lower({status}) LIKE '%{w}%'" for w in words)
    return f"CASE WHEN {cond} THEN 1 ELSE 0 END"
