"""The modelling jobs: split, encode, fit the logistic model, tree and forest, score.

All models train on the exact 70% split of the modelling table (seed 1)
and are scored on the other 30%.  The modelling table is persisted once per
job because every fit reads it repeatedly, and released when the job ends.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from cancelscope.operators import encoding, evaluate, features, forest, logistic, sampling, trees
from cancelscope.sources.tables import read_feed

log = logging.getLogger(__name__)


@dataclass
class ModellingRows:
    """The split modelling table; as a context it releases all persisted frames at its end."""

    table: DataFrame
    train: DataFrame
    test: DataFrame
    levels: dict
    held: list[DataFrame] = field(default_factory=list)

    def persisted(self, df: DataFrame) -> DataFrame:
        self.held.append(df.persist())
        return df

    def __enter__(self) -> ModellingRows:
        return self

    def __exit__(self, *error: object) -> None:
        for df in self.held:
            df.unpersist()


# rows of a task in the passes that fit models
ROWS_PER_TASK = 200_000


def _spread(rows: DataFrame, n: int) -> DataFrame:
    """The ``n`` rows dealt evenly over enough tasks to keep all cores busy, however small they are."""
    return rows.repartition(max(2 * rows.sparkSession.sparkContext.defaultParallelism, n // ROWS_PER_TASK), "source_row")


def modelling_rows(spark: SparkSession, root: str, seed: int = 1) -> ModellingRows:
    """The modelling table split 70/30, with factor levels taken from all rows."""
    feed = read_feed(spark, root)
    # dealt once: copies of a line meet here, and all later steps keep the rows where they are
    base = _spread(features.modelling_base(feed), feed.count()).persist()
    split = sampling.train_test_split(features.feature_table(base, keep_raw=True), "source_row", 0.7, seed).persist()
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    levels = encoding.factor_levels(split)
    # the split is stored now and holds all columns of the table
    base.unpersist()
    return ModellingRows(split, train, test, levels, [split])


def encode_model_features(spark: SparkSession, root: str) -> DataFrame:
    """The twelve terms encoded in long form: treatment dummies for the logistic model.

    One row per (source_row, column): 'payment_methodCash'-style dummy names
    for factors against their baseline level, and the numbers as they are.
    """
    table = features.model_feature_table(read_feed(spark, root))
    return encoding.encode_features(table, "dummy")


def _full_logistic(rows: ModellingRows):
    design = encoding.dummy_design(rows.levels)
    return design, design.apply(rows.train, ("source_row", "cancelled"))


def fit_logistic_full(spark: SparkSession, root: str) -> DataFrame:
    """Unpenalized logistic regression on the twelve terms over training rows."""
    with modelling_rows(spark, root) as rows:
        design, encoded = _full_logistic(rows)
        fit = logistic.fit_logistic(encoded, design)
    return logistic.coefficient_table(fit, spark)


def stepwise_logistic_aic(spark: SparkSession, root: str) -> DataFrame:
    """Backward AIC selection of whole terms; one row per step."""
    with modelling_rows(spark, root) as rows:
        design, encoded = _full_logistic(rows)
        _, trace = logistic.stepwise_aic(encoded, design)
    return logistic.trace_table(trace, spark)


def _cv_error(rows: ModellingRows) -> tuple[int, float, float]:
    folded = sampling.assign_folds(rows.train, "source_row", k=5, seed=123)
    design = encoding.dummy_design({}, numeric=features.NUMERIC_TERMS, factors=())
    return logistic.cv_error(folded, design)


def cv_logistic_error(spark: SparkSession, root: str) -> DataFrame:
    """Raw and adjusted 5-fold CV squared error of the numeric-only logistic model."""
    with modelling_rows(spark, root) as rows:
        k, raw, adjusted = _cv_error(rows)
    schema = StructType(
        [
            StructField("k", IntegerType()),
            StructField("raw", DoubleType()),
            StructField("adjusted", DoubleType()),
        ]
    )
    return spark.createDataFrame([(k, raw, adjusted)], schema)


def forest_rough_impute(spark: SparkSession, root: str) -> DataFrame:
    """Training rows completed for the forest: training medians and commonest levels."""
    feed = read_feed(spark, root)
    base = features.modelling_base(feed).dropDuplicates(["source_row"])
    split = sampling.train_test_split(base, "source_row", 0.7, 1)
    # read several times for medians and levels: computed once, not per pass
    train = split.where(F.col("split") == "train").drop("split").persist()
    try:
        done = features.rough_impute(train)
    finally:
        train.unpersist()
    return done.select("source_row", "cancelled", *features.MODEL_TERMS)


# ---------------------------------------------------------------------- trees

TREE_KEEP = ("source_row", "cancelled")


@dataclass
class TreeJob:
    rows: ModellingRows
    cols: list
    train: DataFrame
    tree: object
    fold_trees: dict = field(default_factory=dict)


def _tree_job(rows: ModellingRows, k: int = 0) -> TreeJob:
    """The training rows' tree; with ``k`` the trees of a k-fold cross-validation grow in the same passes."""
    design = encoding.index_design(rows.levels)
    train, cols = design.apply(rows.train, TREE_KEEP), design.names()
    if not k:
        train = rows.persisted(train)
        return TreeJob(rows, cols, train, trees.fit_tree(train, cols, rows.levels))
    folded = rows.persisted(_spread(sampling.assign_folds(train, "source_row", k=k, seed=1), train.count()))
    return TreeJob(rows, cols, folded, *trees.grow_with_folds(folded, cols, rows.levels))


NODE_SCHEMA = StructType(
    [
        StructField("node_id", LongType()),
        StructField("rule", StringType()),
        StructField("n", LongType()),
        StructField("share", DoubleType()),
        StructField("rate", DoubleType()),
        StructField("predicted", IntegerType()),
        StructField("is_leaf", BooleanType()),
    ]
)

CP_SCHEMA = StructType(
    [
        StructField("cp", DoubleType()),
        StructField("nsplit", IntegerType()),
        StructField("rel_error", DoubleType()),
        StructField("xerror", DoubleType()),
        StructField("xstd", DoubleType()),
    ]
)


def _cp_table(job: TreeJob):
    return trees.cp_table(job.train, job.cols, job.rows.levels, job.tree, job.train, grown=job.fold_trees)


def _pruned(job: TreeJob):
    table = _cp_table(job)
    cp, _ = trees.best_cp(table)
    return table, cp, trees.pruned_at(job.tree, cp)


def fit_cart_tree(spark: SparkSession, root: str) -> DataFrame:
    """Grow the Gini tree (min 20 rows to split, 7 per leaf, depth 30); one row per node."""
    with modelling_rows(spark, root) as rows:
        job = _tree_job(rows)
        nodes = trees.node_summary(job.tree, set(), job.train, job.cols)
    return spark.createDataFrame(nodes, NODE_SCHEMA)


def tree_cp_table(spark: SparkSession, root: str) -> DataFrame:
    """(cp, nsplit, rel_error, xerror, xstd) per nested subtree, 10-fold cross-validated."""
    with modelling_rows(spark, root) as rows:
        table = _cp_table(_tree_job(rows, k=10))
    return spark.createDataFrame([(float(a), int(b), float(c), float(d), e) for a, b, c, d, e in table], CP_SCHEMA)


def prune_tree_min_xerror(spark: SparkSession, root: str) -> DataFrame:
    """The subtree with the lowest cross-validated error (may be the bare root).

    One row per node of the pruned tree, with the chosen cp and split count.
    """
    with modelling_rows(spark, root) as rows:
        job = _tree_job(rows, k=10)
        _, cp, pruned = _pruned(job)
        nodes = trees.node_summary(job.tree, pruned, job.train, job.cols)
    nsplit = trees.n_splits(job.tree, pruned)
    df = spark.createDataFrame(nodes, NODE_SCHEMA)
    return df.select(
        "node_id", "rule", "n", "is_leaf", F.lit(float(cp)).alias("cp"), F.lit(nsplit).alias("nsplit")
    )


def tree_node_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per node of the pruned tree: rule, rows, share, rate and predicted class."""
    with modelling_rows(spark, root) as rows:
        job = _tree_job(rows, k=10)
        _, _, pruned = _pruned(job)
        nodes = trees.node_summary(job.tree, pruned, job.train, job.cols)
    return spark.createDataFrame(nodes, NODE_SCHEMA)


# --------------------------------------------------------------------- forest

FOREST_TREES = 300


def _forest(rows: ModellingRows, shuffle_terms: bool = False, max_rows: int | None = None):
    raw_train = rows.train.withColumns({c: F.col(f"_raw_{c}") for c in features.NUMERIC_TERMS})
    design = encoding.index_design(rows.levels)
    train = design.apply(features.rough_impute(raw_train), TREE_KEEP)
    fitted = forest.fit_forest(
        train, design.names(), rows.levels, n_trees=FOREST_TREES, max_rows=max_rows,
        per_split=forest.candidate_terms(len(features.NUMERIC_TERMS)), shuffle_terms=shuffle_terms,
    )
    return design, fitted


def fit_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """A 300-tree bootstrap forest (two terms per split); one row per tree with its size."""
    with modelling_rows(spark, root) as rows:
        _, fitted = _forest(rows)
    leaves = zip(fitted.report.n_leaves.tolist(), fitted.report.n_cancelled_leaves.tolist())
    sizes = [(number, n, cancelled / n) for number, (n, cancelled) in enumerate(leaves)]
    return spark.createDataFrame(sizes, "tree_id int, n_leaves bigint, share_cancelled_leaves double")


def forest_oob_importance(spark: SparkSession, root: str, max_rows: int | None = None) -> DataFrame:
    """The forest's error and each term's importance, from the training rows that each tree didn't draw.

    ``n_oob`` counts these rows over all trees.  With ``max_rows`` and more
    training rows, a sample of about that size is used.
    """
    with modelling_rows(spark, root) as rows:
        design, fitted = _forest(rows, shuffle_terms=True, max_rows=max_rows)
    found = forest.out_of_bag_importance(fitted)
    same = (fitted.n_train, int(fitted.report.n_out.sum()), forest.out_of_bag_error(fitted))
    return spark.createDataFrame(
        [(term, *found[name], *same) for term, _, name, _ in design.columns],
        "term string, accuracy_drop double, std_error double, importance double, n_train bigint, n_oob bigint, oob_error double",
    )


def forest_votes_by_order(spark: SparkSession, root: str) -> DataFrame:
    """Every tree's vote and the share of votes for cancellation, per test order."""
    with modelling_rows(spark, root) as held:
        design, fitted = _forest(held)
        keep = ("source_row", "order_id", "cancelled")
        # kept beyond the job's persisted rows, or the votes would need the feed prepared and split again
        test = design.apply(held.test, keep).localCheckpoint()
    total = F.aggregate("votes", F.lit(0), lambda n, vote: n + vote)
    return forest.tree_votes(fitted, test, keep).select(
        "source_row",
        "order_id",
        F.col("cancelled").cast("int").alias("cancelled"),
        "votes",
        (total / F.lit(float(FOREST_TREES))).alias("vote_share"),
    )


def forest_variable_importance(spark: SparkSession, root: str) -> DataFrame:
    """Per term: held-out permutation accuracy drop and Gini importance with its rank."""
    with modelling_rows(spark, root) as rows:
        design, fitted = _forest(rows)
        test = design.apply(rows.test, TREE_KEEP)
        terms = {t: name for t, _, name, _ in design.columns}
        out = forest.importance(fitted, rows.persisted(test), terms)
    df = spark.createDataFrame(
        out,
        StructType(
            [
                StructField("term", StringType()),
                StructField("accuracy_drop", DoubleType()),
                StructField("gini_importance", DoubleType()),
            ]
        ),
    )
    w = Window.orderBy(F.desc("gini_importance"), F.asc("term"))
    return df.withColumn("rank_gini", F.row_number().over(w).cast("int"))


# ------------------------------------------------------------ scores, compare


def _all_scores(rows: ModellingRows) -> DataFrame:
    keep = ("source_row", "cancelled")
    # kept beyond the job's persisted rows, or each model's scores would need the feed prepared and split again
    test = rows.test.localCheckpoint()
    # logistic: stepwise model
    design, encoded = _full_logistic(rows)
    best, _ = logistic.stepwise_aic(encoded, design)
    s_log = logistic.score_logistic(best, test, keep)
    # tree: cancelled share of training rows in the pruned leaf
    job = _tree_job(rows, k=10)
    _, _, pruned = _pruned(job)
    encoded_test = encoding.index_design(rows.levels).apply(test, TREE_KEEP)
    s_tree = trees.score_rows(job.tree, pruned, job.train, encoded_test, job.cols, keep)
    # forest: share of trees voting cancelled
    _, fitted = _forest(rows)
    s_forest = forest.vote_share(fitted, encoded_test, keep)
    parts = [
        s_log.select(F.lit("logistic").alias("model"), *keep, "score"),
        s_tree.select(F.lit("tree").alias("model"), *keep, "score"),
        s_forest.select(F.lit("forest").alias("model"), *keep, "score"),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select(
        "model", "source_row", F.col("cancelled").cast("int").alias("cancelled"), "score"
    )


def score_test_orders(spark: SparkSession, root: str) -> DataFrame:
    """Cancellation probability of every test order under the three models."""
    with modelling_rows(spark, root) as rows:
        return _all_scores(rows)


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Test AUC and confusion counts of the three models at 0.9, 0.5, 0.2 and 1/6.

    Runs the whole job: modelling table, exact split, stepwise logistic model,
    pruned tree, forest, and the five-fold cross-validation of the numeric
    logistic model, whose error goes to the log.
    """
    with modelling_rows(spark, root) as rows:
        k, raw, adjusted = _cv_error(rows)
        log.info("numeric logistic model, %d folds: squared error %.5f, adjusted %.5f", k, raw, adjusted)
        scores = rows.persisted(_all_scores(rows))
        cutoffs = (0.9, 0.5, 0.2, 1.0 / 6.0)
        sweep = evaluate.cutoff_sweep(scores, cutoffs, groups=("model",))
        aucs = [
            evaluate.roc_auc(scores.where(F.col("model") == m)).select(
                F.lit(m).alias("model"), F.coalesce("auc_auto", F.lit(0.5)).alias("auc")
            )
            for m in ("logistic", "tree", "forest")
        ]
        auc = aucs[0].unionByName(aucs[1]).unionByName(aucs[2])
        compared = sweep.join(auc, on="model").select(
            "model",
            "cutoff",
            "auc",
            "tp",
            "fp",
            "fn",
            "tn",
            "error_rate",
            (F.lit(5) * F.col("fn") + F.col("fp")).cast("bigint").alias("cost"),
        )
        # one row per model and cutoff
        found = compared.collect()
    return spark.createDataFrame(found, compared.schema)
