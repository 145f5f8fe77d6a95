"""Tests for money arithmetic, statistical moments, date helpers and strict parsers."""

import json
import math
import random
import statistics
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql.functions import array, col

from hearthbook import schema
from hearthbook.functions import dates, moments
from hearthbook.functions.money import format_dollars, percent, format_percent, ratio
from hearthbook.functions.names import normalize_merchant_name
from hearthbook.functions.parsing import parse_as, parse_json_object
from hearthbook.functions.text import lower_case
from hearthbook.sources.tables import create_literal_df
from tests.builders import to_decimals


def evaluate(spark, expression: Column, ddl_schema: str, rows) -> list:
    return [
        row[0]
        for row in create_literal_df(spark, rows, ddl_schema)
        .select(expression)
        .collect()
    ]


def evaluate_on_texts(spark, expression: Column, texts) -> list:
    return evaluate(spark, expression, "text string", [(text,) for text in texts])


def round_half_away_from_zero(value: Fraction, scale: int) -> Decimal:
    unscaled = math.floor(abs(value) * 10**scale + Fraction(1, 2))
    return Decimal(unscaled if value >= 0 else -unscaled).scaleb(-scale)


decimal_totals = st.decimals(min_value=-(10**14), max_value=10**14, places=2)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.tuples(decimal_totals, decimal_totals), min_size=50, max_size=100))
def test_percent_matches_exact_quotient_rounded_once(spark, pairs):
    percent_expr = percent(col("a"), col("b"), scale=1)
    expected = [
        round_half_away_from_zero(100 * Fraction(a) / Fraction(b), 1) if b else None
        for a, b in pairs
    ]
    assert (
        evaluate(spark, percent_expr, "a decimal(22,2), b decimal(22,2)", pairs)
        == expected
    )


def test_ratio_does_not_round_up_just_below_midpoint(spark):
    pairs = [
        to_decimals("1", "200"),
        to_decimals("-1", "200"),
        to_decimals("1e15", "200000000000000000.01"),
    ]
    quotients = evaluate(
        spark, ratio(col("a"), col("b")), "a decimal(22,2), b decimal(22,2)", pairs
    )
    assert tuple(quotients) == to_decimals("0.01", "-0.01", "0")


def test_display_formats(spark):
    rows = [
        to_decimals(amount)
        for amount in ("1234.5", "0", "-1234.45", "12345678901234567.89")
    ]
    formatted = evaluate(
        spark, array(format_dollars("a"), format_percent("a")), "a decimal(22,2)", rows
    )
    assert formatted == [
        ["$1,234.50", "1234.5%"],
        ["$0.00", "0.0%"],
        ["$-1,234.45", "-1234.5%"],
        ["$12,345,678,901,234,567.89", "12345678901234567.9%"],
    ]


@pytest.mark.parametrize(
    "amounts",
    [["0.1"] * 70, ["9999999999.98", "9999999999.99"] * 5, ["-3.5", "0", "12.25"]],
)
def test_stddev_is_exact_regardless_of_partitioning(spark, amounts):
    df = create_literal_df(
        spark, [to_decimals(amount) for amount in amounts], "a decimal(12,2)"
    )
    actual = (
        df.repartition(7)
        .agg(moments.stddev_from_moments(moments.aggregate_moments("a")))
        .first()[0]
    )
    assert actual == pytest.approx(
        float(statistics.stdev(to_decimals(*amounts))), rel=1e-12, abs=0
    )


def test_month_arithmetic_crosses_years_and_clamps_to_month_end():
    assert dates.month_start(date(2025, 2, 14), -2) == date(2024, 12, 1)
    assert dates.month_end(date(2023, 11, 30), 3) == date(2024, 2, 29)
    assert dates.add_months(date(2024, 2, 29), 12) == date(2025, 2, 28)


@pytest.mark.parametrize(
    ("data_type", "accepted", "refused"),
    [
        (
            schema.ID,
            {" 007 ": 7, "-0": 0, "9" * 18: 10**18 - 1},
            ["", "+1", "1.0", "9" * 19, "１", "1\n", "\t1"],
        ),
        (
            schema.MONEY,
            {
                "2.675": Decimal("2.68"),
                "-0.005": Decimal("-0.01"),
                "1.004" + "9" * 60: Decimal("1.00"),
                "0" * 60 + "7": Decimal("7"),
                "9999999999.994": Decimal("9999999999.99"),
            },
            ["9999999999.995", "9" * 60, "1.", ".5", "1e3", "1,000", "$1", "NaN"],
        ),
        (
            schema.DATE,
            {" 2024-02-29 ": date(2024, 2, 29), "1582-10-10": date(1582, 10, 10)},
            [
                "2025-02-29",
                "2025-1-5",
                "2025-01",
                "0000-01-01",
                "2025-01-01 10:00",
                "02025-01-01",
            ],
        ),
        (schema.FLAG, {" T": True, "fAlSe": False}, ["", "yes", "1", "tr"]),
    ],
    ids=["integer", "decimal", "date", "boolean"],
)
def test_parsers_accept_only_valid_formats(spark, data_type, accepted, refused):
    parsed = evaluate_on_texts(
        spark, parse_as(col("text"), data_type), [*accepted, *refused, None]
    )
    assert parsed == [*accepted.values()] + [None] * (len(refused) + 1)


def test_json_parser_preserves_value_text_and_keeps_last_duplicate_key(spark):
    cases = {
        " {} ": {},
        '{"a": null, "A": "", "a": "last"}': {"a": "last", "A": ""},
        '{"a": "first", "a": null}': {"a": None},
        '{"a": 12345678.90, "b": 1e3, "c": true}': {
            "a": "12345678.90",
            "b": "1e3",
            "c": "true",
        },
        '{"a": [1,{"b":2}], "c": -0}': {"a": '[1,{"b":2}]', "c": "-0"},
        '{"a": "x\\": 1", "b": 2.50}': {"a": 'x": 1', "b": "2.50"},
    }
    assert evaluate_on_texts(spark, parse_json_object(col("text")), cases) == list(
        cases.values()
    )


def test_json_parser_matches_strict_reference_on_corrupted_payloads(spark):
    # The payloads are synthetic and deliberately corrupted.
    rng = random.Random(1)
    valid_json = '{"id":"1","name":"a \\"b\\" \\u00e9","sum":-12.50,"tag":null}'
    texts = ["{'a':'1'}", '{"a":NaN}', '{"a":"1",}', "{}{}", "{},{}"]
    texts += ["[{}]", "{}] x", "null", "{1:2}"]
    for _ in range(1500):
        start = rng.randrange(len(valid_json) + 1)
        replacement = rng.choice(["", *'{}[]",:\\ 0.e-\n'])
        texts.append(
            valid_json[:start]
            + replacement
            + valid_json[start + rng.choice((0, 1, 1, 99)) :]
        )

    def reject_constant(constant):
        raise ValueError(constant)

    def parse_strict(text):
        try:
            value = json.loads(
                text, parse_float=str, parse_int=str, parse_constant=reject_constant
            )
        except ValueError:
            return None
        return value if isinstance(value, dict) else None

    parsed = evaluate_on_texts(spark, parse_json_object(col("text")), texts)
    assert dict(zip(texts, parsed, strict=True)) == {
        text: parse_strict(text) for text in texts
    }


def test_normalize_merchant_name_maps_variants_to_canonical_form(spark):
    variants = [
        "Old Café",
        " old  cafe\N{COMBINING ACUTE ACCENT}.",
        "OLD CAFÉ #12",
        "SQ *OLD CAFÉ",
        "Old Café, trading as Beans",
    ]
    assert set(evaluate_on_texts(spark, normalize_merchant_name("text"), variants)) == {
        "old cafe"
    }
    assert evaluate_on_texts(
        spark, normalize_merchant_name("text"), ["Pier 39 電器", "***"]
    ) == ["pier 39 電器", ""]


def test_normalize_merchant_name_strips_only_payment_processor_prefixes(spark):
    assert evaluate_on_texts(
        spark, normalize_merchant_name("text"), ["CABCO *TRIP", "PAY*TRIP"]
    ) == ["cabco trip", "trip"]


def test_lower_case_is_locale_independent(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr"))
    try:
        assert evaluate_on_texts(spark, lower_case("text"), ["INN", "CAFÉ INN"]) == [
            "inn",
            "café inn",
        ]
    finally:
        locale_class.setDefault(original_locale)
