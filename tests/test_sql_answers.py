"""Each job with a SQL statement of its answer must agree with DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from cancelscope.plans import analysis, feed, insight, loaded, loading, repairing
from cancelscope.streaming import city_rates, daily, ingest
from sqlcheck import assert_same_rows, duckdb_answer


def _pairs():
    for module in (loaded, feed, analysis, insight, repairing, ingest, city_rates, daily):
        for attr in dir(module):
            if not attr.endswith("_SQL") or attr in ("STEMS_SQL", "CANCEL_ONLY_SQL"):
                continue
            name = attr[: -len("_SQL")].lower()
            fn = getattr(module, name, None)
            if callable(fn):
                yield pytest.param(fn, getattr(module, attr), id=name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", list(_pairs()))
def test_job_matches_sql(spark, data_root, scale, job, sql):
    root = os.path.join(data_root, scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    assert_same_rows(job(spark, root), duckdb_answer(root, sql))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merge_matches_sql(spark, data_root, scale):
    """The upsert merge (new restaurants numbered after the loaded ones, latest
    feed version per order, the smallest loaded row where loaded rows conflict)."""
    root = os.path.join(data_root, scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    merged = loading.merge_feed_into_tables(spark, root)
    assert_same_rows(merged, duckdb_answer(root, loading.MERGE_FEED_INTO_TABLES_SQL))
