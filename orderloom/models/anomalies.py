"""A review queue of anomalous pending orders, ranked by histogram-based outlier score (HBOS).

Each feature of an order is a value in a context, such as a quantity bucket for one channel. Its
surprisal is the log ratio of the count of the most frequent value in that context to its own count,
over all paid orders. An order's score is the sum of the maximum surprisal of each feature. See
Goldstein and Dengel, "Histogram-based Outlier Score" (2012).
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.cluster.scratch import materialize
from orderloom.functions.parties import card_brand
from orderloom.functions.text import is_blank, simplified
from orderloom.operators.joins import hash_salt, id_salt, salted_join
from orderloom.operators.sequences import with_place
from orderloom.plans.facts import line_measure, typed_orders
from orderloom.plans.items import detailed_items, is_shipping_item, with_order
from orderloom.plans.lines import item_code
from orderloom.plans.orders import DELIVERY_FIELDS
from orderloom.plans.pending import pending_orders
from orderloom.profiles import StoreProfile
from orderloom.sources.store import Store

# A feature is reported as a reason if the mode is at least about 55 times as frequent as its value.
SURPRISAL_THRESHOLD = 4
SURPRISAL_TYPE = "decimal(9,4)"

# Maps each feature name to its context columns and value columns.
FeatureSpecs = Mapping[str, tuple[list[Column | str], list[Column | str]]]


def build_review_queue(store: Store, profile: StoreProfile) -> DataFrame:
    """Rank paid pending orders, most anomalous first, with ``place``, ``score`` and ``reasons``."""
    features = _extract_features(store, profile)
    surprisals = materialize(_compute_surprisal(features))
    salt = id_salt("order_id")
    pending = salted_join(
        features.where("is_pending"), surprisals, ["context", "value"], salt
    )
    max_surprisals = pending.groupBy("order_id", "trait").agg(
        F.max("surprise").alias("surprise")
    )
    reason = F.when(
        F.col("surprise") >= SURPRISAL_THRESHOLD, F.struct("surprise", "trait")
    )
    scored_orders = max_surprisals.groupBy("order_id").agg(
        F.sum("surprise").cast("double").alias("score"),
        F.sort_array(F.collect_list(reason), asc=False)["trait"].alias("reasons"),
    )
    ranked = with_place(scored_orders, "score", "order_id", "place")
    return ranked.select("order_id", "place", "score", "reasons")


def _extract_features(store: Store, profile: StoreProfile) -> DataFrame:
    attributes = (
        "payment_method",
        "card_type",
        "bill_country",
        "bill_postcode",
        *DELIVERY_FIELDS,
    )
    orders = typed_orders(
        store, "channel", "currency_code", "total", *attributes
    ).where("paid")
    pending = pending_orders(store).select("order_id", F.lit(True).alias("is_pending"))
    orders = materialize(orders.join(pending, "order_id", "left"))

    items = detailed_items(store, "qty", "line_total", "cost").where(
        ~is_shipping_item()
    )
    order_headers = orders.select("order_id", "is_pending", "channel", "currency_code")
    lines = with_order(items, order_headers, store)
    return materialize(
        _pack_features(orders, _order_features()).unionByName(
            _pack_features(lines, _line_features(profile))
        )
    ).select("order_id", "is_pending", F.inline("traits"))


def _order_features() -> FeatureSpecs:
    address_matches = [
        simplified(f"bill_{field}") == simplified(f"ship_{field}")
        for field in ("country", "postcode")
    ]
    return {
        "total": (["channel", "currency_code"], _log_bucket(F.col("total"), 2)),
        "address": ([], [*address_matches, *map(is_blank, DELIVERY_FIELDS)]),
        "currency": (["ship_country"], ["currency_code"]),
        "payment": (
            ["channel"],
            [simplified("payment_method"), card_brand("card_type")],
        ),
    }


def _line_features(profile: StoreProfile) -> FeatureSpecs:
    units = line_measure("units")
    unit_price = F.try_divide(line_measure("amount").cast("double"), units)
    return {
        "quantity": (["channel"], _log_bucket(units, 2)),
        "unit_price": ([item_code(profile), "channel"], _log_bucket(unit_price, 1.5)),
    }


def _log_bucket(value: Column, base: float) -> list[Column]:
    """Bucket a value by sign and log magnitude. Zero and unparseable each get their own bucket."""
    return [F.signum(value), F.floor(F.log(float(base), F.abs(value)))]


def _pack_features(df: DataFrame, feature_specs: FeatureSpecs) -> DataFrame:
    """Pack each row's features into an array, hashing contexts and values to keep rows narrow."""

    def hash_columns(*parts: Column | str) -> Column:
        return F.xxhash64(
            *[column for part in parts for column in (F.isnull(part), part)]
        )

    entries = [
        F.struct(
            F.lit(name).alias("trait"),
            hash_columns(F.lit(name), *context).alias("context"),
            hash_columns(*value).alias("value"),
        )
        for name, (context, value) in feature_specs.items()
    ]
    return df.select("order_id", "is_pending", F.array(*entries).alias("traits"))


def _compute_surprisal(features: DataFrame) -> DataFrame:
    counts = materialize(features.groupBy("context", "value").count())
    max_counts = counts.groupBy("context").agg(F.max("count").alias("commonest"))
    surprisal = F.log(F.col("commonest") / F.col("count")).cast(SURPRISAL_TYPE)
    joined = salted_join(counts, max_counts, ["context"], hash_salt("value"))
    return joined.select("context", "value", surprisal.alias("surprise"))
