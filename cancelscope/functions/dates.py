"""Month/day/year date text as dates.

Feed dates are written ``M/d/yyyy``, sometimes zero padded or followed by a
time.  Only the leading ``month/day/4-digit-year`` prefix is read, any time
part is dropped, and text that is not a real calendar date gives NULL.  The
result is midnight as ``timestamp_ntz``, so the session time zone never
shifts it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MDY_PREFIX = r"^ *[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"


def parse_mdy_date(c: Column | str) -> Column:
    """``timestamp_ntz`` midnight of the leading month/day/year prefix, else NULL."""
    text = F.col(c) if isinstance(c, str) else c
    # one search and no condition round it: rows that ask for several parts of a date parse it once
    parts = F.split(F.trim(F.regexp_extract(text, MDY_PREFIX, 0)), "/")
    month, day, year = (F.get(parts, i).try_cast("int") for i in range(3))
    return F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
