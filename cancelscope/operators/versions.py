"""Every version of a customer's attributes, with the time it held."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cancelscope.functions.casts import is_missing_text, strict_bigint
from cancelscope.functions.dates import parse_mdy_date

# feed lines are looked at in blocks of this many line ids, so no customer brings more into a task at once
BLOCK_ROWS = 1_000_000


def customer_attributes() -> dict[str, Column]:
    """The eight attributes of a feed line; NULL where missing or unreadable."""
    texts = {c: F.when(~is_missing_text(c), F.col(c)) for c in ("gender", "age", "city", "churned")}
    dates = {c: F.to_date(parse_mdy_date(c)) for c in ("signup_date", "last_order_date")}
    numbers = {c: strict_bigint(c) for c in ("order_frequency", "loyalty_points")}
    return {**texts, **dates, **numbers}


VERSION_COLUMNS = (
    "gender", "age", "city", "signup_date", "order_frequency", "last_order_date", "loyalty_points", "churned",
)


def customer_versions(feed: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per customer and version of its attributes, numbered from 1.

    A missing value leaves the last known one in force.  A version starts at the
    customer's first line and wherever any attribute changes, and holds until
    the next one starts.  Repeated lines count once; NULL and '' are no customers.

    An account shared by very many orders is cut into blocks of line ids.  What
    is known at the end of each block is carried to the next, as are the numbers
    of versions, so every step but these two handles a block at a time.
    """
    key = ["customer_id", "_block"]
    attributes = customer_attributes()
    lines = (
        feed.where(F.col("customer_id") != "")
        .select(
            "customer_id",
            F.floor(F.col("source_row") / F.lit(block_rows)).alias("_block"),
            "source_row",
            "received_at",
            *[attributes[c].alias(c) for c in VERSION_COLUMNS],
        )
        .repartition(*key)
        .dropDuplicates([*key, "source_row"])
    )
    in_block = Window.partitionBy(*key).orderBy("source_row")
    known = lines.withColumns({c: F.last(c, ignorenulls=True).over(in_block) for c in VERSION_COLUMNS})

    earlier = Window.partitionBy("customer_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    ends = known.groupBy(*key).agg(F.max_by(F.struct(*VERSION_COLUMNS), "source_row").alias("end"))
    carried = ends.select(
        *key,
        F.when(
            F.count("*").over(earlier) > 0,
            F.struct(*[F.last(f"end.{c}", ignorenulls=True).over(earlier).alias(c) for c in VERSION_COLUMNS]),
        ).alias("before"),
    )
    values = F.struct(*[F.coalesce(F.col(c), F.col(f"before.{c}")).alias(c) for c in VERSION_COLUMNS])
    filled = known.join(carried, key).select(*key, "source_row", "received_at", "before", values.alias("now"))
    last = F.coalesce(F.lag("now").over(in_block), F.col("before"))
    marked = filled.withColumn("starts", F.when(last.eqNullSafe(F.col("now")), 0).otherwise(1))
    # in a block, number 0 goes on with the last version of the blocks before
    numbered = marked.withColumn("number", F.sum("starts").over(in_block))
    pieces = numbered.groupBy(*key, "number").agg(
        F.min_by(F.struct("received_at", "now"), "source_row").alias("first"), F.count("*").alias("n_lines")
    )
    offsets = pieces.groupBy(*key).agg(F.max("number").alias("started")).select(
        *key, F.coalesce(F.sum("started").over(earlier), F.lit(0)).alias("offset")
    )
    version = F.col("offset") + F.col("number")
    starts = F.when(F.col("number") > 0, F.col("first"))
    nothing = F.lit(None)
    # each piece tells its own version what it has, and the version before when that ended
    told = F.array(
        F.struct(version.alias("version"), starts.alias("first"), nothing.cast("timestamp").alias("valid_to"), "n_lines"),
        F.struct(
            (version - 1).alias("version"), F.when(F.lit(False), F.col("first")).alias("first"),
            starts["received_at"].alias("valid_to"), F.lit(0).cast("bigint").alias("n_lines"),
        ),
    )
    return (
        pieces.join(offsets, key)
        .select("customer_id", F.inline(told))
        .where("version > 0")
        .groupBy("customer_id", "version")
        .agg(
            F.first("first", ignorenulls=True).alias("first"),
            F.max("valid_to").alias("valid_to"),
            F.sum("n_lines").alias("n_lines"),
        )
        .select(
            "customer_id",
            F.col("version").cast("int").alias("version"),
            F.col("first.received_at").alias("valid_from"),
            "valid_to",
            *[F.col(f"first.now.{c}").alias(c) for c in VERSION_COLUMNS],
            "n_lines",
        )
    )
