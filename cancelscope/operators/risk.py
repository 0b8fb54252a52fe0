"""Risk of cancellation from what is known when an order arrives."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cancelscope.functions.labels import cancel_label
from cancelscope.operators import encoding, features, logistic, repair

# the model terms without the rating, which customers give later
RISK_NUMBERS = tuple(t for t in features.NUMERIC_TERMS if t != "rating")
# numbers beyond these shares of the training orders count as the number there
TAILS = (0.001, 0.5, 0.999)


@dataclass
class RiskModel:
    """A logistic model with all it needs to score any order; ``ranges`` has low, middle and high numbers."""

    ranges: dict[str, list[float]]
    levels: dict[str, list[str]]
    weights: dict[str, float]
    intercept: float

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> RiskModel:
        return cls(**json.loads(text))

    def score(self, orders: DataFrame, keep: tuple[str, ...]) -> DataFrame:
        """``keep`` and ``score``, the probability of cancellation, from 0 to 1 and never NULL.

        Missing numbers count as the middle one, unseen levels as the first.
        """
        design = encoding.dummy_design(self.levels, numeric=RISK_NUMBERS)
        fit = logistic.LogisticFit([], 0.0, 0.0, self.weights, self.intercept, design)
        return logistic.score_logistic(fit, in_range(with_factors(orders), self.ranges), keep)


def with_factors(orders: DataFrame) -> DataFrame:
    """Orders with calendar features and missing categories filled."""
    return features.fill_categories(features.time_features(orders), features.FACTOR_TERMS)


def in_range(orders: DataFrame, ranges: dict[str, list[float]]) -> DataFrame:
    return orders.withColumns(
        {
            c: F.when(F.col(c).isNull(), F.lit(middle)).otherwise(
                F.least(F.greatest(F.col(c).cast("double"), F.lit(low)), F.lit(high))
            )
            for c, (low, middle, high) in ranges.items()
        }
    )


def fit_risk_model(orders: DataFrame, customers: DataFrame) -> RiskModel:
    """Learns from all ``orders``, each with the attributes of its customer.

    Repeated and conflicting rows of an order or a customer count once.
    """
    known = repair.kept_rows(repair.judge_rows(customers, "customer_id"))
    once = repair.kept_rows(repair.judge_rows(orders, "order_id"))
    joined = once.join(known.select("customer_id", "gender", "city", "order_frequency", "loyalty_points"), "customer_id", "left")
    rows = with_factors(joined.withColumn("cancelled", cancel_label("delivery_status", "words"))).select(
        "cancelled", *features.FACTOR_TERMS, *RISK_NUMBERS
    )
    rows.persist()
    try:
        found = rows.agg(*[F.percentile_approx(F.col(c).cast("double"), list(TAILS), 10_000).alias(c) for c in RISK_NUMBERS])
        ranges = {c: list(v or (0.0, 0.0, 0.0)) for c, v in found.first().asDict().items()}
        levels = encoding.factor_levels(rows)
        design = encoding.dummy_design(levels, numeric=RISK_NUMBERS)
        fit = logistic.fit_logistic(design.apply(in_range(rows, ranges), ("cancelled",)), design)
    finally:
        rows.unpersist()
    return RiskModel(ranges, levels, {c: float(w) for c, w in fit.weights.items()}, float(fit.intercept))
