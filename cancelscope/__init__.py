"""cancelscope: order-cancellation analytics on Spark DataFrames.

The package turns a flat food-delivery order feed into customer, restaurant
and order tables, validates loaded order databases, reports cancellation
rates and price distributions by segment, and fits and evaluates the
cancellation models (stepwise logistic regression, a pruned classification
tree and a random forest) with MLlib.  Every function takes and returns
DataFrames so that Catalyst plans the work and executors run it.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
