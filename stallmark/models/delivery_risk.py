"""Predict, at purchase time, the probability that an order will be delivered late.

The model is a logistic regression on the promised lead time, a weekend flag and the seller's history. To prevent
target leakage, features use only the history of earlier periods, in both training and scoring. Orders with identical
features are pre-aggregated into one *cell*, so training cost does not scale with a seller's order volume.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    exp,
    expr,
    floor,
    greatest,
    lit,
    ln,
    log1p,
    weekday,
    when,
    zeroifnull,
)

from stallmark.functions.times import (
    SECONDS_PER_DAY,
    utc_literal,
    whole_seconds_between,
)
from stallmark.operators.joins import lookup_join
from stallmark.sources.scratch import materialize

PERIOD_DAYS = 30
RECENT_PERIODS = 3

# Smoothing strength: the weight of the prior, as a pseudo-count of orders.
PRIOR_ORDERS = 10
RECENT_PRIOR_ORDERS = 30

REGULARIZATION = 1e-3
CELL_KEYS = ["seller_id", "period", "promised_days", "weekend"]
FEATURES = ["seller_odds", "recent_change", "promise", "weekend"]


def _log_odds(probability: Column) -> Column:
    return ln(probability / (1 - probability))


def _build_examples(orders: DataFrame, cutoff: str | datetime) -> DataFrame:
    """Build the training examples, which have a `label`, and the examples to score, which are all in period 0."""
    valid_orders = orders.dropna(
        subset=["order_id", "order_purchase_ts", "estimated_delivery_at"]
    )
    with_cutoff = valid_orders.withColumn("cutoff", utc_literal(cutoff))
    eligible_orders = with_cutoff.filter(
        "order_purchase_ts >= cutoff OR delivered_at < cutoff"
    )
    age_days = whole_seconds_between("order_purchase_ts", "cutoff") / SECONDS_PER_DAY
    promised_days = greatest(
        datediff("estimated_delivery_at", "order_purchase_ts"), lit(0)
    )
    is_training = col("order_purchase_ts") < col("cutoff")
    return eligible_orders.select(
        "order_id",
        "seller_id",
        expr("nvl2(delivered_at, late, NULL) AS was_late"),
        when(is_training, col("late").cast("double")).alias("label"),
        when(is_training, -1 - floor(age_days / PERIOD_DAYS))
        .otherwise(0)
        .alias("period"),
        promised_days.alias("promised_days"),
        (weekday("order_purchase_ts") >= 5).cast("double").alias("weekend"),
    )


def _build_cell_features(examples: DataFrame, global_rate: float) -> DataFrame:
    """Compute per-cell counts and features, including the seller's log-odds at period start and their recent change."""
    cells = examples.groupBy(*CELL_KEYS).agg(
        count("label").alias("n"), F.sum("label").alias("late")
    )

    def smoothed_rate(
        window_start: int, prior: Column | float, prior_weight: int
    ) -> Column:
        history_window = (
            Window.partitionBy("seller_id")
            .orderBy("period")
            .rangeBetween(window_start, -1)
        )
        late_count, order_count = (
            zeroifnull(F.sum(name).over(history_window)) for name in ("late", "n")
        )
        return (late_count + prior_weight * prior) / (order_count + prior_weight)

    baseline_rate = smoothed_rate(Window.unboundedPreceding, global_rate, PRIOR_ORDERS)
    recent_rate = smoothed_rate(-RECENT_PERIODS, baseline_rate, RECENT_PRIOR_ORDERS)
    return cells.withColumns(
        {
            "seller_odds": _log_odds(baseline_rate),
            "recent_change": _log_odds(recent_rate) - _log_odds(baseline_rate),
            "promise": log1p("promised_days"),
        }
    )


def _fit_risk_model(cells: DataFrame) -> Column:
    """Fit the model and return its predicted probability as an expression over a cell's features."""
    weighted_labels = expr("stack(2, 1d, late, 0d, n - late) AS (label, weight)")
    training = cells.select(
        array_to_vector(array(*FEATURES)).alias("features"), weighted_labels
    ).filter("weight > 0")
    model = LogisticRegression(regParam=REGULARIZATION, weightCol="weight").fit(
        training
    )
    margin = sum(
        float(coefficient) * col(name)
        for name, coefficient in zip(FEATURES, model.coefficients)
    )
    return 1 / (1 + exp(-model.intercept - margin))


def late_delivery_risk(orders: DataFrame, cutoff: str | datetime) -> DataFrame:
    """Train on orders delivered before the cutoff, and score those purchased at or after it."""
    examples = materialize(_build_examples(orders, cutoff))
    order_count, late_count = examples.selectExpr(
        "count(label)", "count_if(label = 1)"
    ).first()
    global_rate = (late_count + 0.5) / (order_count + 1)
    cells = materialize(_build_cell_features(examples, global_rate))
    risk = _fit_risk_model(cells) if 0 < late_count < order_count else lit(global_rate)
    predictions = cells.filter("period = 0").select(*CELL_KEYS, risk.alias("late_risk"))
    scored = lookup_join(
        examples.filter("period = 0"), predictions, CELL_KEYS, nulls_match=True
    )
    return scored.select("order_id", "seller_id", "was_late", "late_risk")
