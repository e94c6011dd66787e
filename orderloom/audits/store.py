"""Data quality checks on the shop's raw tables."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.cluster.concurrency import run_in_parallel
from orderloom.cluster.scratch import stage
from orderloom.functions.money import is_number
from orderloom.functions.skus import warehouse_code
from orderloom.functions.text import or_empty
from orderloom.operators.joins import filter_by_keys
from orderloom.plans.catalogue import sku_catalogue
from orderloom.plans.extras import order_referrals
from orderloom.plans.items import exportable_items
from orderloom.plans.orders import ORDER_POST, order_headers
from orderloom.sources.schemas import get_id_column
from orderloom.sources.store import Store

PRODUCT_POST_TYPE = "product"
VARIATION_POST_TYPE = "product_variation"

# Maps each key/value table to the foreign key column that identifies a row's owner.
META_OWNER_COLUMNS = {
    "postmeta": "post_id",
    "order_itemmeta": "order_item_id",
    "usermeta": "user_id",
}


def find_broken_references(store: Store) -> DataFrame:
    """Return ``table_name``, ``row_id`` and ``rule`` for each source integrity violation."""
    posts = store.posts.select(
        F.col("id").alias("target"), F.col("post_type").alias("kind")
    )
    items = store.order_items.select(
        F.col("order_item_id").alias("target"), F.col("order_item_type").alias("kind")
    )
    orders = order_headers(store).withColumnRenamed("order_id", "id")
    ids_with_lines = (
        exportable_items(store).select(F.col("order_id").alias("id")).distinct()
    )
    referrals = order_referrals(store.referrals)
    item_meta = store.order_itemmeta

    is_missing = F.col("kind").isNull()
    is_order = F.col("kind").eqNullSafe(ORDER_POST)
    item_rule = F.when(is_missing, "no_post").when(~is_order, "not_an_order")
    fk_checks = [
        ("referrals", referrals, "order_id", posts, F.when(~is_order, "no_order")),
        ("order_items", store.order_items, "order_id", posts, item_rule),
        ("postmeta", store.postmeta, "post_id", posts, F.when(is_missing, "no_post")),
        (
            "order_itemmeta",
            item_meta,
            "order_item_id",
            items,
            F.when(is_missing, "no_item"),
        ),
    ]
    violations = [
        _format_violations(
            "posts", orders.where(F.isnull("order_date")), F.lit("no_date")
        ),
        _format_violations(
            "posts", orders.join(ids_with_lines, "id", "left_anti"), F.lit("no_lines")
        ),
        _format_violations(
            "referrals", referrals.where(F.isnull("order_id")), F.lit("bad_reference")
        ),
        *run_in_parallel(
            store.spark, *[partial(_find_orphaned_rows, *check) for check in fk_checks]
        ),
    ]
    return reduce(DataFrame.unionByName, violations)


def _format_violations(table: str, rows: DataFrame, rule: Column) -> DataFrame:
    row_id = F.col(get_id_column(table)).alias("row_id")
    return rows.select(F.lit(table).alias("table_name"), row_id, rule.alias("rule"))


def _find_orphaned_rows(
    table: str, rows: DataFrame, link: str, targets: DataFrame, rule: Column
) -> DataFrame:
    """Check each distinct foreign key once, then return the rows whose key violates the rule.

    Invalid keys are staged so that Spark can tell when they are few and avoid shuffling the table.
    """
    references = rows.select(get_id_column(table), F.col(link).alias("target"))
    joined_keys = references.select("target").distinct().join(targets, "target", "left")
    invalid_keys = stage(joined_keys.select("target", rule.alias("rule")).dropna())
    return _format_violations(
        table, references.join(invalid_keys, "target"), F.col("rule")
    )


def union_meta_tables(store: Store) -> DataFrame:
    """Union all key/value tables, adding ``table_name``, ``row_id`` and ``owner_id``."""
    tables = [
        store.table(table).select(
            F.lit(table).alias("table_name"),
            F.col(get_id_column(table)).alias("row_id"),
            F.col(owner_column).alias("owner_id"),
            "meta_key",
            "meta_value",
        )
        for table, owner_column in META_OWNER_COLUMNS.items()
    ]
    return reduce(DataFrame.unionByName, tables)


def find_duplicate_attributes(store: Store) -> DataFrame:
    """Return attributes duplicated for the same owner, with their first and last values.

    Duplicates are rare, so a first pass finds candidates by hash and only their values are
    shuffled. The final filter removes false positives caused by hash collisions.
    """
    key_columns = ["table_name", "owner_id", "meta_key"]
    meta_df = (
        union_meta_tables(store)
        .dropna(subset="meta_key")
        .withColumn("digest", F.xxhash64(*key_columns))
    )
    duplicate_hashes = meta_df.groupBy("digest").count().where(F.col("count") > 1)
    value_counts = (
        filter_by_keys(meta_df, stage(duplicate_hashes.select("digest")), ["digest"])
        .groupBy(*key_columns, "meta_value")
        .agg(
            F.count("*").alias("copies"),
            F.min("row_id").alias("first_id"),
            F.max("row_id").alias("last_id"),
        )
    )
    attributes = value_counts.groupBy(*key_columns).agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("distinct_values"),
        F.min_by("meta_value", "first_id").alias("first_text"),
        F.max_by("meta_value", "last_id").alias("last_text"),
    )
    differs = ~F.col("first_text").eqNullSafe(F.col("last_text"))
    return attributes.where(F.col("row_count") > 1).select(
        *key_columns,
        "row_count",
        "distinct_values",
        "first_text",
        "last_text",
        differs.alias("differs"),
    )


def profile_meta_keys(store: Store) -> DataFrame:
    """Compute row counts, owner counts and value statistics for each meta key."""
    key_columns = ["table_name", "meta_key"]
    meta_df = union_meta_tables(store).withColumn("meta_key", or_empty("meta_key"))
    owner_counts = meta_df.groupBy(*key_columns).agg(
        F.count_distinct("owner_id").alias("owners")
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    value = F.col("meta_value")
    metrics = {
        "null_values": count_rows_where(value.isNull()),
        "empty_values": count_rows_where(value == ""),
        "numeric_values": count_rows_where(is_number(value)),
        "distinct_values": F.count(value),
        "max_length": F.max(F.length(value)),
    }
    value_counts = meta_df.groupBy(*key_columns, "meta_value").count()
    profile = value_counts.groupBy(*key_columns).agg(
        F.sum("count").alias("row_count"),
        *[agg.alias(name) for name, agg in metrics.items()],
    )
    return profile.join(owner_counts, key_columns).select(
        *key_columns, "row_count", "owners", *metrics
    )


def find_sku_collisions(store: Store) -> DataFrame:
    """Return US warehouse codes that two or more distinct catalogue SKUs map to."""
    posts = store.posts.where(
        F.col("post_type").isin(PRODUCT_POST_TYPE, VARIATION_POST_TYPE)
    )
    model = F.when(F.col("post_type") == PRODUCT_POST_TYPE, F.col("cut_base_sku"))
    mapped_skus = (
        sku_catalogue(store)
        .join(posts.withColumnRenamed("id", "post_id"), "post_id")
        .withColumn("warehouse_sku", warehouse_code(model.otherwise(F.col("cut_sku"))))
        .where(F.col("warehouse_sku") != "")
    )
    # Pre-aggregate so that collect_list holds one entry per distinct SKU, not one per post.
    sku_counts = mapped_skus.groupBy("warehouse_sku", "sku").count()
    warehouse_codes = sku_counts.groupBy("warehouse_sku").agg(
        F.sort_array(F.collect_list("sku")).alias("raw_skus"),
        F.sum("count").alias("post_count"),
    )
    return warehouse_codes.where(F.size("raw_skus") > 1)
