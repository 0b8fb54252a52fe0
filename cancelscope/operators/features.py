"""Label and features of the modelling table.

Each feed line becomes one modelling row: the cancellation label, calendar
features of the order date, categorical columns with missing values filled
as ``Unknown`` and numeric columns with missing values replaced by the exact
column median.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cancelscope.functions.casts import strict_bigint, strict_double
from cancelscope.functions.dates import parse_mdy_date
from cancelscope.functions.labels import LABEL_RULES, cancel_label
from cancelscope.operators.normalize import distinct_lines
from cancelscope.operators.ordering import exact_quantiles

DATE_COLUMNS = ("order_date", "signup_date", "last_order_date", "rating_date")

# Fixed level orders of the calendar factors (Monday and January first).
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

CATEGORY_COLUMNS = (
    "gender",
    "city",
    "restaurant_name",
    "category",
    "payment_method",
    "weekday",
    "month",
)
NUMERIC_COLUMNS = ("quantity", "price", "order_frequency", "loyalty_points", "rating", "hour")
INTEGER_TEXT = ("quantity", "order_frequency", "loyalty_points")
DECIMAL_TEXT = ("price", "rating")

# The twelve model terms: six factors and six numbers.
FACTOR_TERMS = ("payment_method", "weekday", "month", "city", "category", "gender")
NUMERIC_TERMS = ("price", "quantity", "order_frequency", "loyalty_points", "rating", "hour")
MODEL_TERMS = FACTOR_TERMS + NUMERIC_TERMS

UNKNOWN = "Unknown"


def with_labels(lines: DataFrame, status: str = "delivery_status") -> DataFrame:
    """Adds one 0/1 column per label rule (``words``, ``stems``, ``cancel_only``)."""
    return lines.withColumns({rule: cancel_label(status, rule) for rule in LABEL_RULES})


def cancel_labels(feed: DataFrame) -> DataFrame:
    """Per distinct line: order id, status and its label under the three rules."""
    lines = distinct_lines(feed).select("source_row", "order_id", "delivery_status")
    return with_labels(lines)


def parse_dates(df: DataFrame, cols: tuple[str, ...] = DATE_COLUMNS) -> DataFrame:
    """Replaces month/day/year text columns by ``timestamp_ntz`` (bad text gives NULL)."""
    return df.withColumns({c: parse_mdy_date(c) for c in cols if c in df.columns})


def time_feature_columns(order_date: str = "order_date") -> dict:
    """hour, weekday and month of the parsed order date; NULL when it does not parse."""
    d = parse_mdy_date(order_date)
    return {
        "hour": F.hour(d).cast("int"),
        "weekday": F.date_format(d, "EEEE"),
        "month": F.date_format(d, "MMM"),
    }


def time_features(df: DataFrame, order_date: str = "order_date") -> DataFrame:
    """Adds hour, weekday and month; all NULL when the order date column is absent."""
    if order_date not in df.columns:
        return df.withColumns(
            {
                "hour": F.lit(None).cast("int"),
                "weekday": F.lit(None).cast("string"),
                "month": F.lit(None).cast("string"),
            }
        )
    return df.withColumns(time_feature_columns(order_date))


def fill_categories(df: DataFrame, cols: tuple[str, ...] = CATEGORY_COLUMNS) -> DataFrame:
    """NULL or exactly 'NA' becomes ``Unknown``; all other text stays as written."""
    return df.withColumns(
        {
            c: F.when(F.col(c).isNull() | (F.col(c) == "NA"), F.lit(UNKNOWN)).otherwise(F.col(c))
            for c in cols
            if c in df.columns
        }
    )


def numeric_columns(df: DataFrame) -> DataFrame:
    """Feed numbers cast as doubles (lenient casts; unparsable text is NULL)."""
    casts = {c: strict_bigint(c).cast("double") for c in INTEGER_TEXT if c in df.columns}
    casts.update({c: strict_double(c) for c in DECIMAL_TEXT if c in df.columns})
    return df.withColumns(casts)


def column_medians(df: DataFrame, cols: tuple[str, ...]) -> dict[str, float | None]:
    """Exact median of each numeric column over all rows (NULL ignored), None without values.

    All columns share their passes over the rows, and no values are shuffled
    but the few near a median.
    """
    found = exact_quantiles(df, [], list(cols), [0.5])
    return {c: found.get(((), c, 0.5)) for c in cols}


def impute_with(df: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Replaces NULLs by the given values; a column without a value stays as is."""
    return df.withColumns(
        {
            c: F.coalesce(F.col(c).cast("double"), F.lit(m).cast("double"))
            if m is not None
            else F.col(c).cast("double")
            for c, m in medians.items()
        }
    )


def modelling_base(feed: DataFrame) -> DataFrame:
    """Every feed line (repeats kept) with label, time features, filled categories and
    numbers cast but not imputed."""
    with_time = feed.withColumns(time_feature_columns())
    typed = numeric_columns(with_time).withColumn("hour", F.col("hour").cast("double"))
    labelled = typed.withColumn("cancelled", cancel_label("delivery_status", "words"))
    filled = fill_categories(labelled)
    return filled.select(
        "source_row",
        "order_id",
        "cancelled",
        *CATEGORY_COLUMNS,
        *NUMERIC_COLUMNS,
    )


def impute_medians(feed: DataFrame) -> DataFrame:
    """Per distinct line: the six numbers with NULLs replaced by their column median.

    Medians are taken over every feed line, repeats included.
    """
    base = modelling_base(feed)
    medians = column_medians(base, NUMERIC_COLUMNS)
    lines = base.dropDuplicates(["source_row"])
    return impute_with(lines, medians).select("source_row", *NUMERIC_COLUMNS)


def model_feature_table(feed: DataFrame, numbers: tuple[str, ...] = NUMERIC_COLUMNS) -> DataFrame:
    """The cleaned modelling table, one row per distinct feed line.

    Medians use all lines, test rows included, as the analysis does.  Only the
    columns in ``numbers`` are imputed and kept.
    """
    return feature_table(modelling_base(feed), numbers)


def feature_table(base: DataFrame, numbers: tuple[str, ...] = NUMERIC_COLUMNS, keep_raw: bool = False) -> DataFrame:
    """The modelling table of the lines in ``base``, which is read several times.

    ``keep_raw`` adds the numbers as they were before imputation, named ``_raw_<name>``.
    """
    medians = column_medians(base, numbers)
    lines = base.dropDuplicates(["source_row"])
    raw = {f"_raw_{c}": F.col(c) for c in numbers} if keep_raw else {}
    return impute_with(lines.withColumns(raw), medians).select(
        "source_row",
        "order_id",
        "cancelled",
        *CATEGORY_COLUMNS,
        *numbers,
        *raw,
    )


def most_frequent_levels(df: DataFrame, cols: tuple[str, ...]) -> dict[str, str | None]:
    """The commonest non-NULL value of each column; ties go to the alphabetically first.

    One job: the columns are unpivoted, levels counted, and the top level
    per column picked by a partially aggregated ``min_by`` over the counts, so
    no task sorts all levels of a column.
    """
    if not cols:
        return {}
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("v")) for c in cols])
        ).alias("cell")
    ).select("cell.column", "cell.v")
    counts = long.where(F.col("v").isNotNull()).groupBy("column", "v").agg(F.count(F.lit(1)).alias("n"))
    top = counts.groupBy("column").agg(
        F.min_by("v", F.struct((-F.col("n")).alias("neg_n"), F.col("v"))).alias("v")
    ).collect()
    found = {r["column"]: r["v"] for r in top}
    return {c: found.get(c) for c in cols}


def rough_impute(
    train: DataFrame,
    numeric: tuple[str, ...] = NUMERIC_TERMS,
    factors: tuple[str, ...] = FACTOR_TERMS,
) -> DataFrame:
    """Forest input: training medians for numbers, commonest level for factors."""
    medians = column_medians(train, numeric)
    out = impute_with(train, medians)
    modes = most_frequent_levels(train, factors)
    return out.withColumns(
        {c: F.coalesce(F.col(c), F.lit(m)) for c, m in modes.items() if m is not None}
    )


def imputed_feed_lines(feed: DataFrame, numbers: tuple[str, ...] = NUMERIC_COLUMNS) -> DataFrame:
    """Every feed line, repeats kept, with label, filled categories and ``numbers`` imputed."""
    base = modelling_base(feed)
    medians = column_medians(base, numbers)
    return impute_with(base, medians)
