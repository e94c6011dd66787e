"""Generate a shop dataset of mostly edge cases. All data, including corrupt text, is synthetic."""

from datetime import datetime, timedelta
from random import Random

from orderloom.plans.orders import ORDER_KEYS
from tests.shop import ORDER_TIME, RETAIL_ROLE, WHOLESALE_ROLE, Shop

ORDER_IDS = [0, -5, 2**62, *range(1000, 1150)]
USER_IDS = list(range(12))
STATUSES = ["wc-processing", "wc-completed"] * 4 + [
    *("wc-pending", "wc-failed", "wc-cancelled", "wc-refunded", "WC-Processing", ""),
]
TIMES = [
    ORDER_TIME,
    ORDER_TIME + timedelta(seconds=600),
    ORDER_TIME + timedelta(seconds=1200, microseconds=1),
    datetime(2023, 1, 31, 23, 59, 59, 999999),
    datetime(2024, 7, 1, 6),
    datetime(2024, 11, 3, 1, 30, 0, 500000),
    datetime(2024, 12, 1),
    datetime(2024, 12, 25),
    datetime(2025, 2, 1),
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(1582, 10, 10),
]
TEXTS = [
    *(
        None,
        "",
        " ",
        " a ",
        'say "hi"',
        '"',
        '""',
        '","',
        "a,b",
        "back\\",
        '\\"',
        "\ttab\t",
    ),
    *(
        "two\nlines",
        "two\r\nlines",
        '"\r\n"',
        "\r",
        "\r\n\r\n",
        "#",
        "NULL",
        "é",
        "é",
        "😀",
    ),
    *("a\x00b", "\ufeffx", "\u2028", 'x"\r\n' * 500),
]
NUMBERS = ["10", "50", "50.00", "3", "1", "7.25"] * 3 + [
    *(
        None,
        "",
        "0",
        "-0",
        "-2",
        "1.5",
        "007",
        "0.00005",
        "-0.00005",
        "1.00000000000001",
    ),
    *(
        "999999999999.99995",
        "0.00000000000001",
        "1000000000000",
        "5\n",
        " 5",
        "5.",
        ".5",
        "+5",
    ),
    *("1e3", "$5", "5,00", "two", "٣"),
]
SKUS = [
    *(
        "A:1-reg",
        "A:1",
        "A-1",
        "B:2-sub",
        "B:2-sub",
        "C-subtle",
        "D-SUB",
        "E-regular",
        "F-s-regub",
    ),
    *(
        "G/5m+1",
        "G/2m+1",
        "H:3/3m+0",
        "I/1m+1",
        "J-sub/4m+2-sub",
        "/K/2m+1",
        "L/m+",
        "M/3m",
    ),
    *(
        "N/1234567890m+1",
        "O/999999999m+999999999",
        "SHIPPING : FLAT",
        "-sub",
        " ",
        "",
        None,
    ),
]
ROLE_MAPS = [
    RETAIL_ROLE,
    WHOLESALE_ROLE,
    WHOLESALE_ROLE,
    "a:0:{}",
    'a:1:{s:20:"whole',
    "",
    None,
]
LINE_TYPES = ["regular", "shipping", "subscription", "subscription", "Regular"]
ITEM_FIGURES = ["_qty", "_line_subtotal", "_line_total", "_line_tax", "cost"]
ORDER_VALUES = {
    "email": [
        None,
        "",
        " ",
        *(f"{n}@example.com" for n in range(40)),
        *[" 1@Example.com "] * 20,
    ],
    "telephone": [
        None,
        "000-000-0000",
        "12345",
        *(f"(555) 01{n:02}" for n in range(99)),
    ],
    "order_total": NUMBERS,
    "order_tax": NUMBERS,
    "shipping_fee": NUMBERS,
    "currency_code": ["USD", "USD", " usd", "CAD", "", None],
    "card_type": [
        "visa",
        "VISA",
        " visa",
        "mc",
        "MasterCard",
        "Amex",
        "discover",
        None,
    ],
    "ship_country": ["US", "US", "u.s.", "CA", " ", None],
    "ship_postcode": ["01234", "01234", "012 34", "K1A 0B1", "", None],
    "ship_address_1": [
        "1 Elm St.",
        "1 elm st",
        "1 Élm St",
        "1 😀lm Rd",
        "2 Elm",
        "Elm",
        ".",
        None,
    ],
}


def make_edge_case_shop(seed: int = 1) -> Shop:
    """Build an edge-case shop dataset that is deterministic for a given seed."""
    shop, rng = Shop(), Random(seed)
    _add_catalogue_and_users(shop, rng)
    _add_orders(shop, rng)
    _add_items(shop, rng)
    _add_ledger_and_logs(shop, rng)
    _add_near_duplicate_orders(shop, rng)
    _add_deleted_customer(shop)
    for rows in shop.rows.values():
        rng.shuffle(rows)
    return shop


def _random_foreign_key(rng: Random, ids: list[int]) -> str | None:
    """Return a random ID as a string, occasionally padded, malformed, empty or null."""
    key = rng.choice(ids)
    edge_cases = [f"00{key}", f" {key}", f"{key}\n", f"{key}x", f"{key:019}", "", None]
    return rng.choice([str(key)] * 20 + edge_cases)


def _add_meta(
    shop: Shop, rng: Random, table: str, entity_id: int, key: str, values: list
) -> None:
    """Add zero to two metadata rows (usually one), occasionally with a key that must be ignored."""
    for _ in range(rng.choice([1] * 12 + [0, 2, 2])):
        stored_key = rng.choice([key] * 40 + [key.upper(), key + " ", None])
        shop.add(table, entity_id, stored_key, rng.choice(values))


def _add_catalogue_and_users(shop: Shop, rng: Random) -> None:
    for post_id, sku in enumerate(SKUS, start=1):
        if post_id % 7:
            shop.post(post_id, rng.choice(["product", "product_variation"]))
        shop.add("postmeta", post_id, "_sku", sku)
    for post_id in (0, 3, 10, 12, 23):
        shop.add("postmeta", post_id, "_sku", rng.choice(SKUS))
    for user_id in USER_IDS[:-1]:
        _add_meta(shop, rng, "usermeta", user_id, "wpxa_capabilities", ROLE_MAPS)


def _add_orders(shop: Shop, rng: Random) -> None:
    for order_id in ORDER_IDS:
        post_type_draw = rng.random() if order_id >= 1000 else 1
        status = rng.choice(STATUSES) if order_id else "wc-processing"
        if post_type_draw > 0.15:
            shop.order(order_id, status, rng.choice([*TIMES, None]))
        elif post_type_draw > 0.05:
            shop.post(
                order_id, "shop_order_refund", status, parent=rng.choice(ORDER_IDS[:20])
            )
            _add_meta(shop, rng, "postmeta", order_id, "_refund_amount", NUMBERS)
        if rng.random() < 0.05:
            continue
        values = {
            **ORDER_VALUES,
            "customer_id": [_random_foreign_key(rng, USER_IDS), "0"],
        }
        for name, key in ORDER_KEYS.items():
            _add_meta(shop, rng, "postmeta", order_id, key, values.get(name, TEXTS))


def _add_items(shop: Shop, rng: Random) -> None:
    names_by_type = {
        "line_item": TEXTS[1:],
        "shipping": ["Flat Rate", "flat rate", "Free Shipping", ""],
        "tax": ["CA-ON-HST-1", "CA-GST-1", "VAT", "--", ""],
        "coupon": ["save10", " SAVE10 ", "vip5", " ", ""],
        "fee": ["Gift wrap"],
    }
    post_ids = list(range(len(SKUS) + 2))
    for item_id in [-(2**63), -1, 0, 2**63 - 1, *rng.sample(range(1, 10**5), 700)]:
        item_type = rng.choice(["line_item"] * 5 + ["shipping", *names_by_type])
        order_id = rng.choice(ORDER_IDS + ORDER_IDS[:4] * 4)
        if rng.random() < 0.97:
            shop.item(
                item_id, order_id, item_type, rng.choice(names_by_type[item_type])
            )
        meta = dict.fromkeys(ITEM_FIGURES, NUMBERS)
        meta["_product_id"] = [
            _random_foreign_key(rng, post_ids + [4] * 10),
            _random_foreign_key(rng, post_ids),
        ]
        meta["_variation_id"] = [
            _random_foreign_key(rng, post_ids),
            _random_foreign_key(rng, post_ids[10:16]),
            "",
        ]
        for key, values in meta.items():
            _add_meta(shop, rng, "order_itemmeta", item_id, key, values)


def _add_ledger_and_logs(shop: Shop, rng: Random) -> None:
    def add_with_duplicates(table: str, *row) -> None:
        shop.rows[table] += [row] * rng.choice([1, 1, 1, 2, 3])

    for i in range(200):
        order_id = rng.choice(ORDER_IDS[1:100])
        counters = [rng.choice([None, -1, *range(8)]) for _ in range(3)]
        invoice = rng.choice([f"WUS-{order_id}"] * 9 + ["WCA-1"])
        entry = (rng.choice([1, 1, 0, 2]), rng.choice(TIMES), rng.choice(LINE_TYPES))
        add_with_duplicates("ledger", order_id, invoice, *entry, *counters)
        context = rng.choice(["woocommerce"] * 4 + ["WooCommerce"])
        amount = rng.choice(NUMBERS) or ""
        shop.add(
            "referrals",
            _random_foreign_key(rng, ORDER_IDS) or "",
            context,
            amount,
            i % 3,
        )
    for i in range(400):
        change = (rng.choice(TIMES), rng.choice([*STATUSES, None, None]))
        add_with_duplicates(
            "order_changes", i * 999, rng.choice([*ORDER_IDS, 77]), *change
        )
        shipment = (rng.choice(ORDER_IDS[:60]), rng.choice(TIMES), rng.choice(SKUS[8:]))
        add_with_duplicates("subscription_shipments", i, *shipment)


def _add_near_duplicate_orders(shop: Shop, rng: Random) -> None:
    """Add orders with the same customer and items, at gaps of 0, 10 min and 10 min + 1 us."""
    for order_id, order_time in enumerate([TIMES[0], *TIMES[:3]], start=2000):
        total = rng.choice(["50", "50.00"])
        email = rng.choice(["a@x.test", " A@x.test"])
        shop.order(order_id, date=order_time, _billing_email=email, _order_total=total)
        for line_index, product_id in enumerate([1, 2, 4, 6, 7, 8]):
            shop.line(order_id * 100 + line_index, order_id, product_id, variation="")


def _add_deleted_customer(shop: Shop) -> None:
    """Add an order from a deleted account whose email matches the near-duplicate guest orders."""
    billing_meta = {
        "_billing_company": TEXTS[-1],
        "_Billing_Fax": "1",
        "_billing_State": "ON",
    }
    shop.order(
        2100,
        _customer_user="99",
        _billing_email="A@X.test ",
        _shipping_city="",
        **billing_meta,
    )
    shop.add("postmeta", 2100, "_billing_company", '","')
    shop.line(210_000, 2100, 1)
