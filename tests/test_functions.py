"""Tests for column expressions, using hand-picked and generated inputs."""

from datetime import date, datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from orderloom.functions import dates, money, parties, skus, text
from tests.shop import ORDER_TIME, WHOLESALE_ROLE


def evaluate(spark, function, input_rows):
    """Apply a column function to each tuple of arguments and return the results."""
    columns = [f"argument_{i}" for i in range(len(input_rows[0]))]
    data_type = "timestamp_ntz" if isinstance(input_rows[0][0], datetime) else "string"
    df = spark.createDataFrame(
        input_rows, ", ".join(f"{column} {data_type}" for column in columns)
    )
    return [row[0] for row in df.select(function(*columns)).collect()]


def terms(sku):
    return F.array(*skus.parse_subscription_terms(sku).values())


CASES = {
    text.as_id: {
        "7": 7,
        "007": 7,
        "9" * 18: 10**18 - 1,
        **dict.fromkeys(["1" * 19, "", " 7", "7\n", "-7", "7.0", "٣", None]),
    },
    text.is_blank: {None: True, "": True, "  ": True, "\t": False, " a": False},
    text.simplified: {"12 Elm St., B": "12elmstb", " ., ": None, None: None},
    money.as_number: {
        "50": Decimal(50),
        "0.00005": Decimal("0.0001"),
        "-0.00005": Decimal("-0.0001"),
        "999999999999.99995": Decimal(10**12),
        **dict.fromkeys(
            ["", "$5", "5,00", "5.", ".5", "+5", "1e3", " 5", "5\n", "1" * 13, None]
        ),
    },
    skus.marks_subscription: {
        "A-sub": True,
        "A-subtle": True,
        "A-SUB": False,
        None: False,
    },
    skus.without_markers: {
        "A-reg-sub": "A",
        "A-regular": "Aular",
        "A-s-regub": "A",
        None: "",
    },
    skus.without_terms: {"A/5m+1": "A", "A/B/C": "A", "/A/B": "/A/B", "A": "A", "": ""},
    skus.warehouse_code: {"V:1:2-sub": "V-1-2-sub"},
    terms: {
        "A/5m+1": [5, 1],
        "A/5m+1-sub": [5, 1],
        "A/3m": [3, 0],
        "A/3M+1": [3, 0],
        "A/xm+2/7m+7": [0, 2],
        "A/1234567890m+123456789": [0, 123456789],
        "A": [0, 0],
    },
    parties.first_role: {
        WHOLESALE_ROLE: "wholesale_subscriber",
        'a:2:{s:8:"customer";b:1;s:20:"wholesale_subscriber";b:1;}': "customer",
        'a:1:{s:20:"whole': "whole",
        "a:0:{}": "",
        None: "",
    },
    parties.card_brand: {
        "MC": "MasterCard",
        "mastercard": "MasterCard",
        "Visa": "Visa",
        "AMEX": "American Express",
        **dict.fromkeys(["discover", " visa", None]),
    },
    dates.clock_text: {
        ORDER_TIME.replace(microsecond=999999): "2024-03-10 02:30:00",
        None: None,
    },
    dates.hour_of: {ORDER_TIME: datetime(2024, 3, 10, 2)},
    dates.month_of: {ORDER_TIME: date(2024, 3, 1), None: None},
    dates.month_label: {ORDER_TIME: "2024-03", None: "undated"},
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_unary_functions_return_expected_values(spark, spark_settings, function, ansi):
    spark_settings({"spark.sql.ansi.enabled": ansi})
    cases = CASES[function]
    results = evaluate(spark, function, [(value,) for value in cases])
    assert dict(zip(cases, results, strict=True)) == cases


def test_printed_name_preserves_separators_for_null_parts(spark):
    names = [("Acme", "Pat", "Doe"), (None, "Pat", "Doe"), (None, None, None)]
    assert evaluate(spark, parties.printed_name, names) == [
        "Acme Pat Doe",
        " Pat Doe",
        "  ",
    ]


def test_seconds_between_ignores_daylight_saving(spark):
    dst_interval = (datetime(2024, 3, 10, 1), datetime(2024, 3, 10, 4, 0, 0, 500000))
    durations = evaluate(
        spark, dates.seconds_between, [dst_interval, dst_interval[::-1]]
    )
    assert durations == [Decimal("10800.5"), Decimal("-10800.5")]


def test_sql_text_escapes_quotes_and_backslashes(spark):
    raw_text = "it's a \\' or \\n"
    assert spark.sql(f"SELECT {text.sql_text(raw_text)}").first()[0] == raw_text


def test_unit_prices(spark):
    cases = {
        ("100", "3"): "33.333333333333",
        ("200", "2"): "100",
        ("1", "2"): "0.5",
        ("1", "3"): "0.33333333333333",
        ("10", "-4"): "-2.5",
        ("0.00000000000001", "500000000000"): "0.00000000000000000000000002",
        ("999999999999", "0.00000000000001"): "99999999999900000000000000",
        **dict.fromkeys([("0", "1"), ("-5", "1"), (None, "1"), ("n/a", "0")], "0"),
        **dict.fromkeys([("10", "0"), ("10", "-0.0"), ("10", "two"), ("10", None)]),
    }
    assert evaluate(spark, money.unit_price, list(cases)) == list(cases.values())


def test_unit_price_rounds_quotient_to_14_significant_digits(spark):
    rng = Random(1)

    def generate_decimal():
        integer_digits = rng.randint(0, 12)
        scale = rng.randint(1, 14)
        return f"{rng.randrange(10**integer_digits)}.{rng.randrange(1, 10**scale):0{scale}}"

    def generate_near_rounding_tie():
        digits = f"{rng.randrange(10**13, 10**14)}5"
        decimal_pos = rng.randint(1, 12)
        return f"{digits[:decimal_pos]}.{digits[decimal_pos:]}"

    pairs = [(generate_decimal(), generate_decimal()) for _ in range(5000)]
    pairs += [
        (generate_near_rounding_tie(), rng.choice(["1", "0.001", "0.0000001"]))
        for _ in range(5000)
    ]
    pairs += [
        ("9" * n + "." + "9" * scale, "1") for n in range(1, 13) for scale in (2, 3, 14)
    ]
    expected_prices = [
        Decimal(f"{float(amount) / float(quantity):.13e}") for amount, quantity in pairs
    ]
    assert evaluate(spark, money.unit_price, pairs) == [
        f"{price.normalize():f}" for price in expected_prices
    ]
