"""Tests for feed rows and CSV serialization, using hand-computed results for a small shop."""

import csv
import io

import pytest
from py4j.protocol import Py4JJavaError

from orderloom.cluster.locations import Location
from orderloom.export import jobs
from orderloom.plans.jobs import adjacent_row_flags
from orderloom.profiles import CA, US
from orderloom.sources.feed_files import format_header, parse_feed, read_feed
from tests.compare import records, collect_sorted_tuples
from tests.shop import make_base_shop

VALUE_COLUMNS = ("description", "price", "amount", "item_tax")


def collect_in_file_order(feed_df, *columns):
    sort_keys = [key for key in ("order_item_id", "slot") if key in feed_df.columns]
    return [
        row[len(sort_keys) :]
        for row in collect_sorted_tuples(feed_df, *sort_keys, *columns)
    ]


def test_adjacent_row_flags_repeat_only_when_orders_interleave_in_their_sequence(
    spark, tmp_path
):
    shop = make_base_shop()
    shop.order(1, _customer_user="7")
    shop.order(2, _customer_user="8")
    shop.order(3, "wc-pending")
    shop.order(4, _customer_user="0")
    for item_id, order_id in enumerate([1, 1, 2, 1, 3, 1, 4, 1]):
        shop.line(item_id, order_id, 501)
    assert collect_sorted_tuples(adjacent_row_flags(spark, shop.write(tmp_path))) == [
        (0, 1, "P", True, True),
        (1, 1, "NP", False, False),
        (2, 2, "P", True, False),
        (3, 1, "P", True, False),
        (4, 3, "P", False, False),
        (5, 1, "P", False, False),
        (6, 4, "P", True, True),
        (7, 1, "P", True, True),
    ]


def test_layouts_have_expected_column_counts():
    column_counts = [
        len(layout) for profile in (US, CA) for layout in profile.layouts.values()
    ]
    assert column_counts == [28, 31, 42, 29, 32, 42]


def test_headers_match_downstream_contract():
    address_header = (
        "Date,Invoice Number,Invoice to Name,Invoice To Address 1,Invoice to Address 2,"
        "Invoice To Address 3,Invoice To City,Invoice To State,Invoice To PostalCode,"
        "Invoice To Country,Ship To Name,Ship To Address1,Ship To Address2,Ship To Address 3,"
        "Ship To City,Ship To State,Ship To PostalCode,Ship To Country"
    )
    item_header = "PO Number,Ship Date,Ship Via,Qty,Item,Description"
    header_with_contact = (
        f"{address_header},Email,Phone,{item_header},Price Each,Amount,Tax"
    )
    payments_header = (
        "OrderID,OrderDate,ISBN/UPC,QtyOrdered,ListPrice,Net Price,ShipVia,ShipCost,TaxAmt,"
        "OrderTot,TaxCode,Source code,list code,comments,Bill2ID,Bill2Name,Bill2addr1,Bill2addr2,"
        "Bill2city,bill2state,bill2zip,bill2country,bill2phone,bill2email,ship2id,ship2name,"
        "ship2first,ship2addr1,ship2addr2,ship2city,ship2state,ship2zip,ship2country,ship2phone,"
        "ship2email,cctype,ccnum,ccexp,ccamt,group,payment_flag,bank_code"
    )
    us_warehouse_header = f"{address_header},{item_header},Price,Amount,Tax,CustomerNum"
    us_headers = [us_warehouse_header, f"{header_with_contact},Coupon,Affiliate Amount"]
    ca_headers = [
        header_with_contact,
        f"{header_with_contact},Coupon,TaxCode,Affiliate Amount",
    ]
    assert [
        format_header(layout)
        for profile in (US, CA)
        for layout in profile.layouts.values()
    ] == [
        '"' + header.replace(",", '","') + '"'
        for header in (*us_headers, payments_header, *ca_headers, payments_header)
    ]


def test_feed_file_matches_expected_bytes(spark, tmp_path):
    shop = make_base_shop()
    shop.order(
        1,
        _customer_user="8",
        _billing_address_1=' a "b",\\ ',
        _billing_city="c\nd\r\né",
    )
    shop.line(1, 1, 501)
    jobs.warehouse_feed_us(spark, shop.write(tmp_path), str(tmp_path / "out"))
    (csv_path,) = (tmp_path / "out").rglob("*.csv")
    assert csv_path.read_bytes().decode("utf-8") == (
        '"Date","Invoice Number","Invoice to Name","Invoice To Address 1","Invoice to Address 2",'
        '"Invoice To Address 3","Invoice To City","Invoice To State","Invoice To PostalCode",'
        '"Invoice To Country","Ship To Name","Ship To Address1","Ship To Address2",'
        '"Ship To Address 3","Ship To City","Ship To State","Ship To PostalCode","Ship To Country",'
        '"PO Number","Ship Date","Ship Via","Qty","Item","Description","Price","Amount","Tax",'
        '"CustomerNum"\r\n'
        '"2024-03-10 02:30:00","WUS-1","  "," a ""b"",\\ ","","","c\nd\r\né","","","",'
        '"  ","","","","","","","","","","upsground","1","SK-100","Cream","30","30","0","8"\r\n'
    )


def test_empty_feed_writes_header_only(spark, sources, tmp_path):
    jobs.payments_feed_ca(spark, sources["empty"], str(tmp_path))
    (csv_path,) = tmp_path.rglob("*.csv")
    assert (
        csv_path.read_bytes().decode() == format_header(CA.layouts["payments"]) + "\r\n"
    )


@pytest.mark.parametrize(
    ("old", "new"),
    [('"Qty"', '"Quantity"'), (',"x"\r\n', "\r\n"), ('"x"\r\n', '"x","x"\r\n')],
    ids=["wrong header", "field missing", "field too many"],
)
def test_parse_feed_raises_on_malformed_file(spark, tmp_path, old, new):
    # The file and its corruption are synthetic.
    layout = US.layouts["merchant"]
    csv_text = format_header(layout) + "\r\n" + ",".join(['"x"'] * len(layout)) + "\r\n"
    (tmp_path / "feed=merchant").mkdir()
    (tmp_path / "feed=merchant" / "part.csv").write_bytes(
        csv_text.replace(old, new).encode()
    )
    feed_df = parse_feed([Location(spark, str(tmp_path))], layout, ["feed"])
    with pytest.raises(Py4JJavaError, match="does not conform|MALFORMED"):
        feed_df.select("invoice_no").collect()
