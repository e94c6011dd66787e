"""Declared schemas of the shop's tables. The first column of each is its id."""

SCHEMAS = {
    "posts": (
        "id bigint, post_date timestamp_ntz, post_status string, post_type string, "
        "post_parent bigint"
    ),
    "postmeta": "meta_id bigint, post_id bigint, meta_key string, meta_value string",
    "order_items": (
        "order_item_id bigint, order_id bigint, order_item_name string, order_item_type string"
    ),
    "order_itemmeta": "meta_id bigint, order_item_id bigint, meta_key string, meta_value string",
    "usermeta": "umeta_id bigint, user_id bigint, meta_key string, meta_value string",
    "referrals": (
        "referral_id bigint, reference string, context string, amount string, affiliate_id bigint"
    ),
    "ledger": (
        "order_id bigint, invoice_no string, processed int, processed_date timestamp_ntz, "
        "order_type string, order_qty int, processed_qty int, remaining_qty int"
    ),
    "order_changes": (
        "change_id bigint, order_id bigint, changed_at timestamp_ntz, new_status string"
    ),
    "subscription_shipments": (
        "shipment_id bigint, order_id bigint, shipped_at timestamp_ntz, variation_sku string"
    ),
}

# Tables written by the shop. Ids are unique within each table.
SHOP_TABLES = (
    "posts",
    "postmeta",
    "order_items",
    "order_itemmeta",
    "usermeta",
    "referrals",
)
# Tables in the shop's database. The other two are event logs that arrive as streams.
DATABASE_TABLES = (*SHOP_TABLES, "ledger")
# The lookup key that exports use for each table, as a SQL expression.
LOOKUP_COLUMNS = {
    "posts": "id",
    "postmeta": "post_id",
    "order_items": "order_id",
    "order_itemmeta": "order_item_id",
    "usermeta": "user_id",
    "referrals": "coalesce(try_cast(reference AS bigint), -1)",
    "ledger": "order_id",
}
# Columns that may contain nulls.
NULLABLE_COLUMNS = (
    *(
        "post_date",
        "meta_key",
        "meta_value",
        "order_qty",
        "processed_qty",
        "remaining_qty",
    ),
    *("new_status", "variation_sku"),
)
# The ledger records an order's lines by type.
LEDGER_KEY = ["order_id", "order_type"]


class SchemaError(ValueError):
    """Raised when a declared source column is missing, has the wrong type or has invalid nulls."""


def get_column_types(table: str) -> dict[str, str]:
    """Return the table's column names mapped to their types, in schema order."""
    return dict(column.split() for column in SCHEMAS[table].split(","))


def get_id_column(table: str) -> str:
    """Return the name of the table's id column, which is always the first."""
    return next(iter(get_column_types(table)))
