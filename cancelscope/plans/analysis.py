"""Jobs of the exploratory and evaluation analysis over the feed's modelling rows.

Price distributions per outcome, the exact train/test split and folds, a
fixed price-based stand-in score evaluated like a model (AUC, confusion
counts, cutoff sweep and cost cutoff), and the closed-form tree and
logistic steps on payment method.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cancelscope.operators import distributions, evaluate, features, sampling, stumps
from cancelscope.plans import sqltext as q
from cancelscope.sources.tables import read_feed


def _prices(spark: SparkSession, root: str) -> DataFrame:
    lines = features.imputed_feed_lines(read_feed(spark, root), ("price",))
    return lines.select("cancelled", "price")


def _scored(spark: SparkSession, root: str) -> DataFrame:
    table = features.model_feature_table(read_feed(spark, root), ("price",))
    return table.select(
        "source_row", "cancelled", evaluate.price_standin_score("price").alias("score")
    )


PRICE_SUMMARY_BY_OUTCOME_SQL = f"""
SELECT CAST(cancelled AS INTEGER) AS cancelled, min(price) AS min, quantile_cont(price, 0.25) AS q1,
       quantile_cont(price, 0.5) AS median, avg(price) AS mean, quantile_cont(price, 0.75) AS q3,
       max(price) AS max
FROM {q.IMPUTED_PRICES} WHERE price IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def price_summary_by_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Six-number summary of feed price per words label (repeats counted)."""
    return distributions.numeric_summary(_prices(spark, root), "price", "cancelled")


PRICE_IQR_OUTLIERS_SQL = f"""
WITH p AS (SELECT * FROM {q.IMPUTED_PRICES} WHERE price IS NOT NULL),
qs AS (SELECT cancelled, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3
       FROM p GROUP BY cancelled)
SELECT CAST(qs.cancelled AS INTEGER) AS cancelled, qs.q1, qs.q3,
       CAST(count(*) FILTER (WHERE p.price < qs.q1 - 1.5 * (qs.q3 - qs.q1)
                              OR p.price > qs.q3 + 1.5 * (qs.q3 - qs.q1)) AS BIGINT) AS n_outliers
FROM qs JOIN p ON p.cancelled = qs.cancelled GROUP BY 1, 2, 3 ORDER BY 1
"""


def price_iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Feed prices outside the 1.5 IQR fences per words label."""
    return distributions.iqr_outliers(_prices(spark, root), "price", "cancelled")


PRICE_BOX_STATS_SQL = f"""
WITH p AS (SELECT cancelled, price, row_number() OVER (PARTITION BY cancelled ORDER BY price) AS r,
                  count(*) OVER (PARTITION BY cancelled) AS n
           FROM {q.IMPUTED_PRICES} WHERE price IS NOT NULL),
d AS (SELECT DISTINCT cancelled, n, floor((n + 3) / 2) / 2 AS d FROM p),
h AS (SELECT d.cancelled,
        (SELECT avg(price) FROM p WHERE p.cancelled = d.cancelled AND p.r IN (floor(d.d), ceil(d.d))) AS lower_hinge,
        (SELECT avg(price) FROM p WHERE p.cancelled = d.cancelled
            AND p.r IN ((d.n + 1) // 2, d.n // 2 + 1)) AS median,
        (SELECT avg(price) FROM p WHERE p.cancelled = d.cancelled
            AND p.r IN (d.n + 1 - floor(d.d), d.n + 1 - ceil(d.d))) AS upper_hinge
      FROM d)
SELECT CAST(h.cancelled AS INTEGER) AS cancelled,
  min(p.price) FILTER (WHERE p.price BETWEEN lower_hinge - 1.5 * (upper_hinge - lower_hinge)
                                         AND upper_hinge + 1.5 * (upper_hinge - lower_hinge)) AS whisker_low,
  h.lower_hinge, h.median, h.upper_hinge,
  max(p.price) FILTER (WHERE p.price BETWEEN lower_hinge - 1.5 * (upper_hinge - lower_hinge)
                                         AND upper_hinge + 1.5 * (upper_hinge - lower_hinge)) AS whisker_high,
  CAST(count(*) FILTER (WHERE NOT p.price BETWEEN lower_hinge - 1.5 * (upper_hinge - lower_hinge)
                                          AND upper_hinge + 1.5 * (upper_hinge - lower_hinge)) AS BIGINT) AS n_out
FROM h JOIN p ON p.cancelled = h.cancelled
GROUP BY h.cancelled, h.lower_hinge, h.median, h.upper_hinge ORDER BY 1
"""


def price_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Tukey box-plot statistics of feed price per words label."""
    return distributions.box_stats(_prices(spark, root), "price", "cancelled")


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate price quartiles per words label within 1% rank error; exact counts."""
    return distributions.approx_quantiles(_prices(spark, root), "price", "cancelled")


# ------------------------------------------------------------------- sampling


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Exactly floor(0.7 n) modelling rows as 'train', the rest 'test' (seed 1)."""
    table = read_feed(spark, root).select("source_row").distinct()
    return sampling.train_test_split(table, "source_row", 0.7, 1).select("source_row", "split")


def assign_cv_folds(spark: SparkSession, root: str) -> DataFrame:
    """Ten near-equal random folds over the training rows (seed 1)."""
    table = read_feed(spark, root).select("source_row").distinct()
    train = sampling.train_test_split(table, "source_row", 0.7, 1).where(F.col("split") == "train")
    return sampling.assign_folds(train, "source_row", k=10, seed=1).select("source_row", "fold")


# -------------------------------------------------------- stand-in evaluation

ROC_AUC_PRICE_SCORE_SQL = f"""
WITH s AS (SELECT cancelled, s FROM {q.STANDIN_SCORES} WHERE s IS NOT NULL),
r AS (SELECT cancelled, rank() OVER (ORDER BY s) + (count(*) OVER (PARTITION BY s) - 1) / 2.0 AS mr FROM s),
t AS (SELECT CAST(count(*) FILTER (WHERE cancelled = 1) AS BIGINT) AS n_pos,
             CAST(count(*) FILTER (WHERE cancelled <> 1) AS BIGINT) AS n_neg,
             sum(mr) FILTER (WHERE cancelled = 1) AS rank_sum FROM r),
m AS (SELECT median(s) FILTER (WHERE cancelled = 1) AS m_pos,
             median(s) FILTER (WHERE cancelled <> 1) AS m_neg FROM s),
a AS (SELECT n_pos, n_neg, CASE WHEN n_pos > 0 AND n_neg > 0
        THEN (rank_sum - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg) END AS auc_fixed FROM t)
SELECT n_pos, n_neg, auc_fixed, CASE WHEN m_neg > m_pos THEN 1 - auc_fixed ELSE auc_fixed END AS auc_auto
FROM a, m
"""


def roc_auc_price_score(spark: SparkSession, root: str) -> DataFrame:
    """Exact AUC of the price stand-in score, fixed and automatic direction."""
    return evaluate.roc_auc(_scored(spark, root))


def approx_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """AUC of the price stand-in score from 2000 quantile buckets (error about 0.001)."""
    return evaluate.approx_roc_auc(_scored(spark, root))


def _confusion_sql(cutoff: str) -> str:
    return f"""
  CAST(count(*) FILTER (WHERE s >= {cutoff} AND cancelled = 1) AS BIGINT) AS tp,
  CAST(count(*) FILTER (WHERE s >= {cutoff} AND cancelled <> 1) AS BIGINT) AS fp,
  CAST(count(*) FILTER (WHERE s < {cutoff} AND cancelled = 1) AS BIGINT) AS fn,
  CAST(count(*) FILTER (WHERE s < {cutoff} AND cancelled <> 1) AS BIGINT) AS tn"""


CONFUSION_AT_CUTOFF_SQL = f"""
SELECT 0.5::DOUBLE AS cutoff, tp, fp, fn, tn, n_unscored,
       CASE WHEN tp + fp + fn + tn > 0 THEN (fp + fn) / (tp + fp + fn + tn) END AS error_rate
FROM (SELECT {_confusion_sql('0.5')},
      CAST(count(*) FILTER (WHERE s IS NULL) AS BIGINT) AS n_unscored FROM {q.STANDIN_SCORES})
"""


def confusion_at_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts of the price stand-in score at cutoff 0.5."""
    return evaluate.confusion_matrix(_scored(spark, root), 0.5)


CUTOFF_SWEEP_SQL = f"""
SELECT c.cutoff, x.* EXCLUDE (cutoff), {q.ratio_half_up('x.fp + x.fn', 'x.tp + x.fp + x.fn + x.tn', 4)} AS error_rate
FROM (VALUES (0.9::DOUBLE), (0.5::DOUBLE), (0.2::DOUBLE)) c(cutoff),
LATERAL (SELECT c.cutoff AS cutoff, {_confusion_sql('c.cutoff')} FROM {q.STANDIN_SCORES}) x
ORDER BY c.cutoff DESC
"""


def cutoff_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts of the price stand-in score at 0.9, 0.5 and 0.2 in one pass."""
    return evaluate.cutoff_sweep(_scored(spark, root))


COST_WEIGHTED_CUTOFF_SQL = f"""
SELECT (1.0 / 6.0)::DOUBLE AS cutoff, tp, fp, fn, tn,
       {q.ratio_half_up('fp + fn', 'tp + fp + fn + tn', 4)} AS error_rate,
       CAST(5 * fn + fp AS BIGINT) AS cost
FROM (SELECT {_confusion_sql('(1.0 / 6.0)::DOUBLE')} FROM {q.STANDIN_SCORES})
"""


def cost_weighted_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts and cost at the 5:1 cost cutoff of 1/6."""
    return evaluate.cost_cutoff(_scored(spark, root), fn_cost=5.0, fp_cost=1.0)


# ------------------------------------------------------ closed-form model steps


def best_payment_split(spark: SparkSession, root: str) -> DataFrame:
    """Best single Gini split of the modelling rows on payment method."""
    table = features.modelling_base(read_feed(spark, root)).dropDuplicates(["source_row"])
    return stumps.best_factor_split(table, "payment_method", "cancelled")


LOGISTIC_PAYMENT_ONLY_SQL = f"""
WITH lv AS (SELECT payment_method AS level, sum(cancelled) AS a, count(*) - sum(cancelled) AS b
            FROM {q.MODEL_TABLE} GROUP BY 1),
base AS (SELECT * FROM lv ORDER BY level LIMIT 1),
dev AS (SELECT -2 * sum(CASE WHEN a > 0 THEN a * ln(a / (a + b)) ELSE 0 END
                      + CASE WHEN b > 0 THEN b * ln(b / (a + b)) ELSE 0 END) AS deviance,
               count(*) AS k FROM lv)
SELECT '(Intercept)' AS term,
       CASE WHEN base.a > 0 AND base.b > 0 THEN ln(base.a / base.b) END AS estimate,
       CASE WHEN base.a > 0 AND base.b > 0 THEN sqrt(1.0 / base.a + 1.0 / base.b) END AS std_error,
       dev.deviance, dev.deviance + 2 * dev.k AS aic
FROM base, dev
UNION ALL
SELECT 'payment_method' || lv.level,
       CASE WHEN lv.a > 0 AND lv.b > 0 AND base.a > 0 AND base.b > 0
            THEN ln(lv.a / lv.b) - ln(base.a / base.b) END,
       CASE WHEN lv.a > 0 AND lv.b > 0 AND base.a > 0 AND base.b > 0
            THEN sqrt(1.0 / lv.a + 1.0 / lv.b + 1.0 / base.a + 1.0 / base.b) END,
       dev.deviance, dev.deviance + 2 * dev.k
FROM lv, base, dev WHERE lv.level <> base.level
"""


def logistic_payment_only(spark: SparkSession, root: str) -> DataFrame:
    """Closed-form one-factor logistic model of cancellation on payment method."""
    table = features.modelling_base(read_feed(spark, root)).dropDuplicates(["source_row"])
    return stumps.one_factor_logistic(table, "payment_method", "cancelled")
