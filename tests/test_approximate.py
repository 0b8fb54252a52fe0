"""Approximate jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import os

import numpy as np
import pytest
from cancelscope.plans import analysis


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_approx_auc_close_to_exact(spark, data_root, size):
    root = os.path.join(data_root, size)
    exact = analysis.roc_auc_price_score(spark, root).first()
    approx = analysis.approx_roc_auc(spark, root).first()
    assert (approx.n_pos, approx.n_neg) == (exact.n_pos, exact.n_neg)
    assert abs(approx.auc - exact.auc_fixed) <= 0.005


def test_approx_quantiles_within_rank_error(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    prices = analysis._prices(spark, root).toPandas()
    for r in analysis.approx_price_quantiles(spark, root).collect():
        values = np.sort(prices.loc[prices.cancelled == r.cancelled, "price"].dropna().to_numpy())
        n = len(values)
        assert r.n == n
        positions = np.nonzero(values == r.value)[0] + 1
        assert len(positions) > 0
        assert np.min(np.abs(positions - r.p * n)) <= 0.01 * n
