"""Row-by-row builders for test shop datasets. All people, addresses and cards are synthetic."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from orderloom.sources.schemas import SCHEMAS, get_column_types

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
# This local time does not exist in the test session's time zone (DST gap from 02:00 to 03:00).
ORDER_TIME = datetime(2024, 3, 10, 2, 30)
RETAIL_ROLE = 'a:1:{s:8:"customer";b:1;}'
WHOLESALE_ROLE = 'a:1:{s:20:"wholesale_subscriber";b:1;}'


def write_table(table: str, rows: list[tuple], path: Path) -> None:
    """Write rows as one Parquet file with the table's declared schema."""
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in get_column_types(table).items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


class Shop:
    """In-memory builder for a shop's tables. Extra keyword arguments become meta entries."""

    def __init__(self):
        self.rows = {table: [] for table in SCHEMAS}

    def add(self, table, *values):
        """Append a row with the table's next ID."""
        self.rows[table].append((len(self.rows[table]) + 1, *values))

    def set(self, table, row_id, **updates):
        """Update every row whose first column equals `row_id`."""
        for index, row in enumerate(self.rows[table]):
            if row[0] == row_id:
                updated_row = (
                    dict(zip(get_column_types(table), row, strict=True)) | updates
                )
                self.rows[table][index] = tuple(updated_row.values())

    def remove(self, table, row_id):
        self.rows[table] = [row for row in self.rows[table] if row[0] != row_id]

    def post(self, post_id, kind, status="publish", date=ORDER_TIME, parent=0, **meta):
        self.rows["posts"].append((post_id, date, status, kind, parent))
        for key, value in meta.items():
            self.add("postmeta", post_id, key, value)

    def order(self, order_id, status="wc-processing", date=ORDER_TIME, **meta):
        self.post(order_id, "shop_order", status, date, **meta)

    def item(self, item_id, order_id, kind, name, **meta):
        self.rows["order_items"].append((item_id, order_id, name, kind))
        for key, value in meta.items():
            self.add("order_itemmeta", item_id, key, value)

    def line(
        self, item_id, order_id, product_id, variation=0, qty="1", total="30", tax="0"
    ):
        meta = {
            "_product_id": str(product_id),
            "_variation_id": str(variation),
            "_qty": qty,
        }
        name = "Plan" if variation else "Cream"
        self.item(
            item_id,
            order_id,
            "line_item",
            name,
            **meta,
            _line_total=total,
            _line_tax=tax,
        )

    def record(
        self, order_id, order_type, processed=1, counters=(None,) * 3, date=ORDER_TIME
    ):
        entry = (order_id, f"WUS-{order_id}", processed, date, order_type, *counters)
        self.rows["ledger"].append(entry)

    def write(self, output_dir: Path) -> str:
        for table, rows in self.rows.items():
            write_table(table, rows, output_dir / f"{table}.parquet")
        return str(output_dir)


def make_base_shop() -> Shop:
    """Build a shop with a product, a subscription, two customers and no orders."""
    shop = Shop()
    shop.post(501, "product", _sku="SK:100-reg")
    shop.post(502, "product", _sku="SK:200-sub")
    shop.post(602, "product_variation", parent=502, _sku="SK:200A/5m+1")
    shop.add("usermeta", 7, "wpxa_capabilities", RETAIL_ROLE)
    shop.add("usermeta", 8, "wpxa_capabilities", WHOLESALE_ROLE)
    return shop


def make_small_shop() -> Shop:
    """Build a shop with four orders (retail, wholesale, unpaid, already exported) and a refund."""
    shop = make_base_shop()
    names = {
        f"_{address_type}_{part}_name": name
        for address_type in ("billing", "shipping")
        for part, name in (("first", "Pat"), ("last", "Doe"))
    }
    for order_id, status, user_id, total, tax, shipping, card_type in [
        (101, "wc-processing", "7", "179.50", "19.5", "10.00", "mc"),
        (102, "wc-completed", "8", "100.00", "0", "0", "visa"),
        (103, "wc-pending", "0", "30.00", "0", "0", None),
        (104, "wc-processing", "0", "30.00", "0", "0", "amex"),
    ]:
        amounts = {
            "_order_total": total,
            "_order_tax": tax,
            "_order_shipping": shipping,
        }
        shop.order(
            order_id,
            status,
            _customer_user=user_id,
            _wc_moneris_card_type=card_type,
            **names,
            **amounts,
        )
    shop.post(
        105, "shop_order_refund", "wc-completed", parent=104, _refund_amount="30.00"
    )

    shop.line(1, 101, 501, qty="3", total="100", tax="13")
    shop.line(2, 101, 502, 602, total="50.00", tax="6.5")
    shop.item(3, 101, "shipping", "Flat Rate", cost="10.00")
    shop.item(4, 101, "tax", "CA-ON-HST-1")
    shop.item(5, 101, "coupon", "save10")
    shop.item(6, 101, "coupon", "vip5")
    shop.line(7, 102, 501, qty="4", total="100")
    shop.item(8, 102, "shipping", "Free Shipping")
    shop.line(9, 103, 501)
    shop.line(10, 104, 501)
    shop.line(11, 105, 501, qty="-1", total="-30")

    shop.add("referrals", "101", "woocommerce", "4.00", 1)
    shop.add("referrals", "101", "woocommerce", "5.00", 1)
    shop.add("referrals", "102", "other", "9.00", 1)
    shop.record(104, "regular")
    return shop


def make_large_shop(orders: int, pending: int = 0) -> Shop:
    """Build orders from ID 1000, each with its own customer and product; the last are pending."""
    shop = make_base_shop()
    for n in range(1000, 1000 + orders):
        shop.order(n, _customer_user=str(n), _order_total="30")
        shop.add("usermeta", n, "wpxa_capabilities", RETAIL_ROLE)
        shop.add("referrals", str(n), "woocommerce", "1", 1)
        shop.post(n + 10**6, "product", _sku=f"SK:{n}")
        shop.line(n, n, n + 10**6)
        if n < 1000 + orders - pending:
            shop.record(n, "regular")
    return shop
