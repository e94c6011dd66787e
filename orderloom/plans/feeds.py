"""Build the warehouse, merchant and payments feeds from order lines with boundary flags.

Each feed has ``order_item_id`` (and ``slot``) as sort keys, then its layout's fields as strings.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import clock_text
from orderloom.functions.skus import SHIPPING_SKU
from orderloom.functions.text import sql_text
from orderloom.layouts import Field, Layout
from orderloom.plans.lines import LINE_COLUMNS
from orderloom.plans.orders import with_status
from orderloom.plans.pending import PAYMENT_LINE
from orderloom.profiles import MERCHANT, PAYMENTS, WAREHOUSE, StoreProfile

# Values that override the source line's quantity and amounts on a packaging row.
PACKAGING_VALUES = {
    "quantity": "1",
    "price": "0.00",
    "amount": "0.00",
    "item_tax": "0.00",
}
# The line columns required by ``pick_list_rows``.
PICK_COLUMNS = (
    *("status", "payment_flag", "user_role", "warehouse_sku", "description"),
    *PACKAGING_VALUES,
)


def feed_columns(profile: StoreProfile, feeds: Collection[str]) -> list[str]:
    """Return the line columns that the given feeds output or depend on."""
    required = {"order_item_id", "order_id", "status", "payment_flag"}
    required |= {
        field.copies or field.name for feed in feeds for field in profile.layouts[feed]
    }
    if WAREHOUSE in feeds:
        required |= set(PICK_COLUMNS)
    return [name for name in LINE_COLUMNS if name in required]


def mask_unexported_lines(
    lines: DataFrame, profile: StoreProfile, preserved_columns: Collection[str]
) -> DataFrame:
    """Null out lines that no feed exports, except for ``preserved_columns`` and base columns."""
    is_payment = F.col("payment_flag") == PAYMENT_LINE
    is_exported = F.col("status").isin(*profile.goods_statuses) | is_payment
    preserved_columns = {*preserved_columns, *feed_columns(profile, [])}
    masked_columns = [name for name in lines.columns if name not in preserved_columns]
    return lines.withColumns(
        {name: F.when(is_exported, F.col(name)) for name in masked_columns}
    )


def add_packaging(lines: DataFrame, packaging: Sequence[str]) -> DataFrame:
    """Insert one row per packaging item before each line that needs packaging.

    The original line has ``slot`` 0. Its packaging rows have negative slots, ending at -1.
    """
    first_slot = F.when(F.col("needs_packaging"), -len(packaging)).otherwise(0)
    exploded_df = lines.withColumn("slot", F.explode(F.sequence(first_slot, F.lit(0))))
    packaging_item = F.element_at(F.lit(list(packaging)), F.col("slot"))
    overrides = {
        **PACKAGING_VALUES,
        "warehouse_sku": packaging_item,
        "description": packaging_item,
    }
    return exploded_df.withColumns(
        {
            name: F.when(F.col("slot") < 0, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )


def pick_list_rows(lines: DataFrame, profile: StoreProfile) -> DataFrame:
    """Return the pick list rows. Packaging is kept even if its source line is filtered out."""
    df = add_packaging(with_status(lines, profile.goods_statuses), profile.packaging)
    if profile.picks_shipping_lines:
        return df
    return df.where(F.col("warehouse_sku") != SHIPPING_SKU)


def warehouse_feed(lines: DataFrame, profile: StoreProfile) -> DataFrame:
    """Build the warehouse pick list feed."""
    return render(
        pick_list_rows(lines, profile),
        profile.layouts[WAREHOUSE],
        "order_item_id",
        "slot",
    )


def merchant_feed(lines: DataFrame, profile: StoreProfile) -> DataFrame:
    """Build the line-level accounting feed, with the affiliate amount only on flagged lines."""
    affiliate_amount = F.when(F.col("shows_affiliate"), F.col("affiliate_amount"))
    df = with_status(lines, profile.goods_statuses)
    df = df.withColumn("affiliate_amount", affiliate_amount)
    return render(df, profile.layouts[MERCHANT], "order_item_id")


def payments_feed(lines: DataFrame, profile: StoreProfile) -> DataFrame:
    """Build the feed of payment lines, using each order's stored totals without aggregation."""
    df = with_status(lines, profile.payment_statuses)
    df = df.where(F.col("payment_flag") == PAYMENT_LINE)
    return render(df, profile.layouts[PAYMENTS], "order_item_id")


FEED_BUILDERS = {
    WAREHOUSE: warehouse_feed,
    MERCHANT: merchant_feed,
    PAYMENTS: payments_feed,
}


def build_feeds(lines: DataFrame, profile: StoreProfile) -> dict[str, DataFrame]:
    """Build all three feeds, keyed by name."""
    return {name: build(lines, profile) for name, build in FEED_BUILDERS.items()}


def render(df: DataFrame, layout: Layout, *sort_keys: str) -> DataFrame:
    """Select the sort keys, then the layout's fields as strings. Nulls become empty strings."""
    formatted_df = df.withColumn("order_date", clock_text("order_date"))
    return formatted_df.selectExpr(*sort_keys, *map(_field_sql, layout))


def _field_sql(field: Field) -> str:
    if field.constant is not None:
        return f"{sql_text(field.constant)} AS `{field.name}`"
    return f"coalesce(`{field.copies or field.name}`, '') AS `{field.name}`"
