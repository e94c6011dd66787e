"""Subset a store to selected orders, keeping the full history out of pivots and shuffles."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.cluster.concurrency import run_in_parallel
from orderloom.functions.text import as_id
from orderloom.operators.joins import IdFilter, broadcast_if_small
from orderloom.plans.items import ITEM_KEYS
from orderloom.plans.orders import ORDER_KEYS, ROLE_MAP_KEY
from orderloom.sources.store import SKU_KEY, Store

# The attributes that exports and reports read from each key/value table.
ATTRIBUTE_KEYS = {
    "postmeta": [*ORDER_KEYS.values(), SKU_KEY],
    "order_itemmeta": [*ITEM_KEYS.values()],
    "usermeta": [ROLE_MAP_KEY],
}
# The attributes that link an item to its product and variation.
LINK_KEYS = (ITEM_KEYS["product_id"], ITEM_KEYS["variation_id"])
# Larger subsets reference so many customers and products that looking them up by id saves little.
MAX_SUBSET_FRACTION = 0.1

# Materializes a DataFrame for as long as the caller needs it.
Materializer = Callable[[DataFrame], DataFrame]


def restrict_to_orders(
    store: Store, order_ids: IdFilter, fraction: float, keep: Materializer
) -> Store:
    """Apply the cheaper of ``extract_subset`` and ``only_orders`` for this fraction of history."""
    return (
        extract_subset(store, order_ids, keep)
        if fraction < MAX_SUBSET_FRACTION
        else only_orders(store, order_ids)
    )


def only_orders(store: Store, order_ids: IdFilter) -> Store:
    """Filter the store to the given orders, keeping all users and SKUs.

    Nearly all rows of other orders are filtered out at scan time. The rest are dropped by
    downstream joins.
    """
    return _filter_order_tables(store, order_ids, scattered=False).replace(
        skus=store.skus
    )


def extract_subset(store: Store, order_ids: IdFilter, keep: Materializer) -> Store:
    """Extract a small store with the given orders and the users and SKUs they reference.

    Every table is read once, by id. Before aggregation, users and SKUs are pruned with a Bloom
    filter of the referenced ids. On a replica, the cost is independent of the history's size.
    """
    order_ids = order_ids.with_gaps()
    return _with_user_tables(
        partial(item_excerpt, store, order_ids, keep), store, order_ids, keep
    )


def extend_item_subset(store: Store, order_ids: IdFilter, keep: Materializer) -> Store:
    """Like ``extract_subset``, for orders in an ``item_excerpt``, reusing its materialized data."""
    order_ids = order_ids.with_gaps()
    return _with_user_tables(
        partial(only_orders, store, order_ids), store, order_ids, keep
    )


def item_excerpt(
    store: Store,
    order_ids: IdFilter,
    keep: Materializer,
    keys: Sequence[str] = (*ITEM_KEYS.values(),),
) -> Store:
    """Like ``extract_subset``, for callers that need no customers and only the given item keys."""
    subset = _filter_order_tables(store, order_ids.with_gaps(), scattered=True)
    meta = keep(subset.order_itemmeta.where(F.col("meta_key").isin(*keys)))
    product_ids = _referenced_id_filter(meta, *LINK_KEYS)
    skus = broadcast_if_small(keep(store.skus_near(product_ids)))
    return subset.replace(skus=skus, order_itemmeta=meta)


def _with_user_tables(
    load_item_subset: Callable[[], Store],
    store: Store,
    order_ids: IdFilter,
    keep: Materializer,
) -> Store:
    def load_user_tables() -> dict:
        meta = keep(
            _filter_known_attributes(store.near("postmeta", order_ids), "postmeta")
        )
        user_ids = _referenced_id_filter(meta, ORDER_KEYS["customer_id"])
        return {"postmeta": meta, "usermeta": partial(store.near, "usermeta", user_ids)}

    subset, tables = run_in_parallel(store.spark, load_item_subset, load_user_tables)
    return subset.replace(**tables)


def _filter_order_tables(store: Store, order_ids: IdFilter, scattered: bool) -> Store:
    items, item_ids = IdFilter.stored(
        store.near("order_items", order_ids), "order_item_id"
    )
    item_ids = item_ids.with_gaps() if scattered else item_ids
    order_keyed_tables = ("postmeta", "referrals", "ledger")
    return store.replace(
        posts=order_ids.without_strangers(store.near("posts", order_ids), "id"),
        order_items=items,
        order_itemmeta=store.near("order_itemmeta", item_ids),
        **{name: partial(store.near, name, order_ids) for name in order_keyed_tables},
    )


def _filter_known_attributes(meta: DataFrame, table: str) -> DataFrame:
    return meta.where(F.col("meta_key").isin(*ATTRIBUTE_KEYS[table]))


def _referenced_id_filter(meta: DataFrame, *keys: str) -> IdFilter:
    referenced_ids = meta.where(F.col("meta_key").isin(*keys)).select(
        as_id("meta_value").alias("id")
    )
    return IdFilter.stored(referenced_ids.distinct(), "id")[1].with_gaps().blurred()
