"""Whole modelling jobs on a small feed: the laws that their results must keep."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cancelscope.operators import features
from cancelscope.plans import analysis, modelling


@pytest.fixture(autouse=True)
def nothing_stays_cached(spark):
    spark.catalog.clearCache()
    yield
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_rough_imputation_completes_the_training_rows(spark, sf0001):
    rows = modelling.forest_rough_impute(spark, sf0001)
    split = analysis.train_test_split(spark, sf0001).where("split = 'train'")
    assert rows.select("source_row").exceptAll(split.select("source_row")).count() == 0
    assert rows.count() == split.count()
    assert rows.dropna(subset=list(features.MODEL_TERMS)).count() == rows.count()


def test_encoded_terms_set_one_dummy_of_a_factor_at_most(spark, sf0001):
    encoded = modelling.encode_model_features(spark, sf0001)
    entries = encoded.select("source_row", F.inline("features"))
    set_dummies = entries.where("column LIKE 'payment_method%'")
    assert set_dummies.groupBy("source_row").count().where("count > 1").count() == 0
    assert set_dummies.where("value <> 1").count() == 0


def test_every_tree_votes_on_every_test_order(spark, sf0001):
    votes = modelling.forest_votes_by_order(spark, sf0001).collect()
    assert len(votes) == analysis.train_test_split(spark, sf0001).where("split = 'test'").count()
    for r in votes:
        assert len(r.votes) == 300 and set(r.votes) <= {0, 1}
        assert r.vote_share == pytest.approx(sum(r.votes) / 300)


def test_out_of_bag_report_has_all_terms_and_the_expected_rows(spark, sf0001):
    found = {r.term: r for r in modelling.forest_oob_importance(spark, sf0001).collect()}
    assert set(found) == set(features.MODEL_TERMS)
    n = found["price"].n_train
    assert found["price"].n_oob == pytest.approx(300 * n * (1 - 1 / n) ** n, rel=0.01)
    assert 0 < found["price"].oob_error < 0.5
    # orders carry no time of day, so this term has a single value
    assert (found["hour"].accuracy_drop, found["hour"].std_error, found["hour"].importance) == (0, 0, 0)


def test_three_models_score_every_test_order(spark, sf0001):
    scores = modelling.score_test_orders(spark, sf0001).persist()
    counts = {r.model: r["count"] for r in scores.groupBy("model").count().collect()}
    assert set(counts) == {"logistic", "tree", "forest"} and len(set(counts.values())) == 1
    assert scores.where("score IS NULL OR score < 0 OR score > 1").count() == 0
    scores.unpersist()


def test_votes_do_not_read_the_feed_again(spark, sf0001):
    assert modelling.forest_votes_by_order(spark, sf0001).inputFiles() == []
