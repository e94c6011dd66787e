"""Pivot key/value rows into columns and deduplicate rows by key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import sql_text


def pivot_attributes(
    meta: DataFrame, entity_col: str, keys: Mapping[str, str], row_id: str = "meta_id"
) -> DataFrame:
    """Pivot to one row per entity that has any of ``keys``, a map of column names to meta keys.

    Values match those of ``pivot_first_values``. Here the row id and value are compared as one
    binary value, because Spark would copy every key's struct for each row it aggregates.
    """
    meta_keys = list(dict.fromkeys(keys.values()))
    keys_sql = ", ".join(map(sql_text, meta_keys))
    entries = meta.where(f"meta_key IN ({keys_sql})").select(
        entity_col,
        F.expr(f"array_position(array({keys_sql}), meta_key) AS place"),
        _encode_entry(row_id).alias("entry"),
    )
    aggs = {
        n: f"min(if(place = {meta_keys.index(key) + 1}, entry, null))"
        for n, key in keys.items()
    }
    return entries.groupBy(entity_col).agg(
        *[_decode_entry(sql).alias(n) for n, sql in aggs.items()]
    )


def _encode_entry(row_id: str) -> Column:
    """Encode the id as nine order-preserving bytes, then a marker and the value if non-null."""
    id_hex = f"'1' || lpad(hex(bigint({row_id}) ^ shiftleft(1L, 63)), 17, '0')"
    value = "coalesce(X'01' || binary(meta_value), X'')"
    return F.expr(f"unhex(coalesce({id_hex}, repeat('0', 18))) || {value}")


def _decode_entry(entry: str) -> Column:
    return F.expr(f"if(length({entry}) > 9, string(substring({entry}, 11)), null)")


def pivot_first_values(
    meta: DataFrame, entity_col: str, keys: Mapping[str, str], row_id: str = "meta_id"
) -> DataFrame:
    """Pivot to one row per entity, taking each key's value at the lowest row id, even if null.

    Uses a single aggregation for any number of keys and supports streaming. State per entity is
    one value per key, so an entity with millions of rows is reduced before the shuffle.
    """
    entries = meta.select(
        entity_col, "meta_key", F.struct(row_id, "meta_value").alias("entry")
    )
    return entries.groupBy(entity_col).agg(
        *[_first_value(key, name) for name, key in keys.items()]
    )


def _first_value(key: str, alias: str) -> Column:
    """Return an aggregate expression for the key's value at the lowest row id.

    This is evaluated once per key for every row. The row's hash is computed only once and
    short-circuits most comparisons, and ``min`` of a struct needs half the buffers of ``min_by``.
    """
    is_key = f"hash(meta_key) = hash({sql_text(key)}) AND meta_key = {sql_text(key)}"
    return F.expr(f"min(if({is_key}, entry, null)).meta_value AS `{alias}`")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by``, using map-side partial aggregation."""
    first_row = F.min(_sortable_row_struct(df, keys, order_by))
    return df.groupBy(*keys).agg(first_row.alias("winner")).select(*keys, "winner.*")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``, using map-side partial aggregation."""
    last_row = F.max(_sortable_row_struct(df, keys, order_by))
    return df.groupBy(*keys).agg(last_row.alias("winner")).select(*keys, "winner.*")


def _sortable_row_struct(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    return F.struct(*order_by, *other_cols)
