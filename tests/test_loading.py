"""Loading, merging and streaming the feed: nothing lost, nothing twice."""

from __future__ import annotations

import pyspark.sql.functions as F
import pytest
from pyspark.sql import Window

from cancelscope.operators import association, stumps, validate
from cancelscope.plans import loading
from cancelscope.sources.order_csv import read_order_csv
from cancelscope.sources.tables import FEED_TEXT_COLUMNS, read_feed, read_loaded_tables, read_table
from cancelscope.streaming import city_rates, daily, feed_stream, ingest


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_clean_export_loads_and_a_bad_feed_writes_nothing(spark, sf0001):
    spark.sql("CREATE DATABASE clean_load")
    counts = {r.table_name: r.n for r in loading.build_order_database(spark, sf0001, "clean_load").collect()}
    lines = read_table(spark, sf0001, "order_export")
    assert counts["orders"] == lines.count() == spark.table("clean_load.orders").count()
    assert "source_row" in spark.table("clean_load.orders").columns
    spark.sql("CREATE DATABASE refused_load")
    with pytest.raises(loading.FeedRejected):
        loading.build_database(read_feed(spark, sf0001), "refused_load")
    assert spark.catalog.listTables("refused_load") == []


def test_a_load_that_stops_halfway_leaves_all_old_tables(spark, sf0001, monkeypatch):
    spark.sql("CREATE DATABASE halfway")
    lines = read_table(spark, sf0001, "order_export")
    half = lines.where("source_row % 2 = 0")
    load = loading.build_database(half, "halfway")
    names = ("customers", "restaurants", "orders")
    tables = {n: spark.table(f"halfway.{n}") for n in names}
    before = {n: _rows(tables[n]) for n in names}
    counts = validate.table_counts(tables).collect()
    assert {r.table_name: r.n for r in counts} == {n: load.measured[n]["n"] for n in names}
    checks = {c: n for c, n in load.measured["orders"].items() if c != "n"}
    assert checks == validate.field_checks(tables["orders"]).first().asDict()

    stage = loading.Load.stage

    def stopping(self, name, *rest):
        if name == "orders":
            raise RuntimeError("stopped after the second table")
        return stage(self, name, *rest)

    monkeypatch.setattr(loading.Load, "stage", stopping)
    with pytest.raises(RuntimeError, match="second table"):
        loading.build_database(lines, "halfway")
    assert {n: _rows(spark.table(f"halfway.{n}")) for n in names} == before
    monkeypatch.undo()
    loading.build_database(lines, "halfway")
    assert spark.table("halfway.orders").count() == lines.count()


def test_a_plain_table_in_the_way_is_kept_under_another_name(spark, sf0001):
    spark.sql("CREATE DATABASE occupied")
    spark.range(3).write.saveAsTable("occupied.orders")
    lines = read_table(spark, sf0001, "order_export")
    load = loading.build_database(lines, "occupied")
    assert spark.table("occupied.orders").count() == lines.count()
    assert spark.table(f"occupied.orders_before_{load.load_id}").count() == 3


def test_merge_orphans_no_order_and_merging_again_changes_nothing(spark, sf0001):
    feed, tables = read_feed(spark, sf0001), read_loaded_tables(spark, sf0001)
    for name in ("merged_once", "merged_twice"):
        spark.sql(f"CREATE DATABASE {name}")
    orders = loading.merge_feed(feed, tables, "merged_once")
    names = ("customers", "restaurants", "orders")
    once = {n: spark.table(f"merged_once.{n}") for n in names}
    assert once["restaurants"].join(tables["restaurants"], ["restaurant_id", "restaurant_name"]).count() == tables["restaurants"].count()
    known = tables["restaurants"].select("restaurant_id")
    orphans = orders.where("restaurant_id IS NOT NULL").join(once["restaurants"], "restaurant_id", "left_anti")
    before = tables["orders"].where("restaurant_id IS NOT NULL").join(known, "restaurant_id", "left_anti")
    assert orphans.join(before, "order_id", "left_anti").count() == 0
    loading.merge_feed(feed, once, "merged_twice")
    for n in names:
        assert _rows(spark.table(f"merged_twice.{n}")) == _rows(once[n])


@pytest.mark.parametrize(
    "job", [ingest.stream_ingest_feed, city_rates.stream_rate_by_city, daily.stream_daily_cancellations]
)
def test_stream_of_an_empty_feed_gives_no_rows(spark, sf0001, tmp_path, job):
    read_feed(spark, sf0001).limit(0).write.parquet(str(tmp_path / "order_feed.parquet"))
    assert job(spark, str(tmp_path)).collect() == []


def test_lines_of_one_busy_day_are_landed_by_several_tasks(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(feed_stream, "LINES_PER_FILE", 300)
    feed = read_feed(spark, sf0001).withColumn("received_at", F.lit("2024-05-01 10:00:00").cast("timestamp"))
    feed.coalesce(1).write.parquet(str(tmp_path / "order_feed.parquet"))
    # else so few lines would be put together again
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        landed = ingest.stream_ingest_feed(spark, str(tmp_path), str(tmp_path / "out"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = ingest.landing_verdicts(feed.dropDuplicates(["source_row"])).where("reason IS NULL")
    assert _rows(landed) == _rows(expected.select(*ingest.LANDED_COLUMNS))
    assert len(landed.inputFiles()) > 2


@pytest.mark.parametrize(
    "job", [ingest.stream_ingest_feed, city_rates.stream_rate_by_city, daily.stream_daily_cancellations]
)
def test_stream_over_late_files_with_a_restart_equals_one_file(spark, sf0001, tmp_path, job):
    feed = read_feed(spark, sf0001)
    third = F.ntile(3).over(Window.orderBy(F.desc("source_row")))
    parts = feed.withColumn("part", third).persist()
    folder, out = tmp_path / "order_feed.parquet", str(tmp_path / "out")
    for n in (1, 2):  # the newest lines arrive first
        parts.where(F.col("part") == n).drop("part").coalesce(1).write.mode("append").parquet(str(folder))
    job(spark, str(tmp_path), out, 1)
    parts.where(F.col("part") >= 2).drop("part").coalesce(1).write.mode("append").parquet(str(folder))
    assert _rows(job(spark, str(tmp_path), out, 1)) == _rows(job(spark, sf0001))


def test_csv_under_both_missing_value_rules(spark, tmp_path):
    # made up for the test: cells with every awkward character
    header = ",".join(reversed(FEED_TEXT_COLUMNS))
    cells = {"dish_name": '"a ""b"", \\ \nc "', "city": "NA", "price": "", "gender": "", "rating": "NA"}
    line = ",".join(cells.get(c, " x ") for c in reversed(FEED_TEXT_COLUMNS))
    (tmp_path / "orders.csv").write_text(f"{header}\n{line}\n")
    raw, na = (read_order_csv(spark, str(tmp_path / "orders.csv"), rule).first() for rule in ("raw", "na"))
    assert raw["dish_name"] == na["dish_name"] == 'a "b", \\ \nc '
    assert (raw["city"], raw["price"], raw["gender"], raw["rating"], raw["quantity"]) == ("NA", "", "", "NA", " x ")
    assert (na["city"], na["price"], na["gender"], na["rating"]) == (None, None, "", None)


def test_chi_square_of_a_worked_table(spark):
    rows = [("x", 1)] * 10 + [("x", 0)] * 20 + [("y", 1)] * 20 + [("y", 0)] * 10
    df = spark.createDataFrame(rows, "side string, cancelled int").withColumn("same", F.lit("z"))
    got = {r.attribute: r for r in association.association(df, ("side", "same")).collect()}
    assert got["side"].chi_square == pytest.approx(20 / 3) and got["side"].p_value == pytest.approx(0.009823)
    assert got["same"].chi_square is None and got["same"].p_value is None
    assert association.chi_square_tail(7.814728, 3) == pytest.approx(0.05, abs=1e-6)


def test_best_split_with_equal_rates_puts_the_first_level_apart(spark):
    rows = [(p, y) for p in "CAB" for y in (0, 1)]
    df = spark.createDataFrame(rows, "payment_method string, cancelled int")
    got = {r.payment_method: r.side for r in stumps.best_factor_split(df, "payment_method").collect()}
    assert got == {"A": "left", "B": "right", "C": "right"}
