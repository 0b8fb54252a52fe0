"""Risky orders are flagged once, at their first line, whatever the feed holds."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F
from cancelscope.sources.tables import read_feed
from cancelscope.streaming.risk_flags import flag_risky_orders


def test_a_stopped_stream_goes_on_with_the_same_model(spark, sf0001, tmp_path):
    root, out = tmp_path / "root", str(tmp_path / "out")
    root.mkdir()
    for name in ("diners", "restaurants", "food_orders"):
        shutil.copyfile(os.path.join(sf0001, f"{name}.parquet"), root / f"{name}.parquet")
    feed = read_feed(spark, sf0001)
    middle = feed.agg(F.median("source_row")).first()[0]
    feed.where(F.col("source_row") < middle).coalesce(1).write.parquet(str(root / "order_feed_1.parquet"))
    early = {tuple(r) for r in flag_risky_orders(spark, str(root), out).collect()}
    feed.where(F.col("source_row") >= middle).coalesce(1).write.parquet(str(root / "order_feed_2.parquet"))
    # other loaded orders would give another model
    shutil.copyfile(root / "diners.parquet", root / "food_orders.parquet")
    both = {tuple(r) for r in flag_risky_orders(spark, str(root), out).collect()}
    assert early < both
    whole = {tuple(r)[:3] for r in flag_risky_orders(spark, sf0001).collect()}
    assert {r[:3] for r in both} == whole
    assert len(both) == len(whole)
