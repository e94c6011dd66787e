"""Predict the risk of order failure or cancellation from features available at checkout."""

import operator
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.cluster.scratch import materialize
from orderloom.functions.dates import to_calendar_date
from orderloom.functions.text import or_empty, simplified
from orderloom.plans.facts import typed_orders
from orderloom.profiles import CANCELLED, FAILED, PAID_STATUSES, REFUNDED
from orderloom.sources.store import Store

HASHED_FEATURES = 1024
REGULARISATION = 0.001
# Decimal places in the risk score. Further digits vary with task completion order.
RISK_DIGITS = 6

_ADDRESS_PARTS = ("postcode", "country")


def predict_failure_risk(store: Store, cutoff: date) -> DataFrame:
    """Train on orders before ``cutoff`` and return ``label`` and ``risk`` for the rest.

    Features have low cardinality, so one pass aggregates the training set into a few weighted
    rows, and the cost of fitting the logistic regression does not grow with order volume.
    """
    features = _checkout_features()
    orders = materialize(_labelled_orders(store, features))
    is_before_cutoff = to_calendar_date("order_date") < cutoff
    training_orders = orders.where(is_before_cutoff & F.col("label").isNotNull())
    examples = materialize(training_orders.groupBy(*features, "label").count())
    label_counts = dict(examples.groupBy("label").sum("count").collect())

    scored = orders.where(~is_before_cutoff)
    if len(label_counts) < 2:
        risk = F.lit((label_counts.get(1, 0) + 1) / (sum(label_counts.values()) + 2))
    else:
        hasher = FeatureHasher(
            numFeatures=HASHED_FEATURES, inputCols=list(features), outputCol="features"
        )
        regression = LogisticRegression(weightCol="count", regParam=REGULARISATION)
        scored = hasher.transform(scored).withColumn(
            "features", vector_to_array(F.col("features"))
        )
        risk = _predict_probability(
            regression.fit(hasher.transform(examples)), F.col("features")
        )
    return scored.select("order_id", "label", F.round(risk, RISK_DIGITS).alias("risk"))


def _predict_probability(model: LogisticRegressionModel, features: Column) -> Column:
    """Return the predicted probability as a column expression over a feature array.

    ``model.transform`` would serialise the training summary, including the session, to every task.
    That fails once the session has observed a metric, as every export does.
    """
    weights = enumerate(model.coefficients.toArray().tolist())
    terms = F.array(*[features[index] * weight for index, weight in weights if weight])
    margin = F.aggregate(
        terms.cast("array<double>"), F.lit(model.intercept), operator.add
    )
    return 1 / (1 + F.exp(-margin))


def _checkout_features() -> dict[str, Column]:
    """Return the feature expressions available at checkout.

    Status, paid date and card details are set on payment, so they would cause target leakage.
    """
    features = {
        "is_guest": F.isnull("customer_id"),
        "channel": F.col("channel"),
        "payment_method": or_empty(simplified("payment_method")),
        "has_total": F.col("total").isNotNull(),
        "log_total": F.round(F.log1p(F.greatest("total", F.lit(0))), 1),
    }
    for field in _ADDRESS_PARTS:
        is_match = simplified(f"bill_{field}") == simplified(f"ship_{field}")
        features[f"same_{field}"] = F.coalesce(
            is_match.cast("string"), F.lit("unknown")
        )
    return features


def _labelled_orders(store: Store, features: dict[str, Column]) -> DataFrame:
    address_cols = [
        f"{prefix}_{field}" for prefix in ("bill", "ship") for field in _ADDRESS_PARTS
    ]
    orders = typed_orders(
        store, "customer_id", "channel", "payment_method", "total", *address_cols
    )
    status = F.col("status")
    label = F.when(status.isin(FAILED, CANCELLED), 1).when(
        status.isin(*PAID_STATUSES, REFUNDED), 0
    )
    dated_orders = orders.dropna(subset="order_date").withColumns(features)
    return dated_orders.select(
        "order_id", "order_date", label.alias("label"), *features
    )
