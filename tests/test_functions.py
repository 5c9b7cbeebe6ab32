"""Tests for the column functions. All malformed values are synthetic."""

import hashlib
import re
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support.compare import collect_sorted_rows
from tests.support.rows import day, make_dataframe
from wagenpark.functions import cleaning
from wagenpark.functions.keys import differing_fields, surrogate_key
from wagenpark.functions.measures import percent, rounded_percent, rounded_ratio
from wagenpark.functions.rules import first_match, assign_tier
from wagenpark.functions.times import first_after, last_before, utc_date
from wagenpark.sources.tables import create_small_dataframe


def apply_rule(spark, rule, texts):
    """Apply a column function to each string and return a dict of input to output."""
    return dict(
        collect_sorted_rows(
            make_dataframe(spark, "text string", [(text,) for text in texts]).select(
                "text", rule(F.col("text"))
            )
        )
    )


def evaluate_columns(spark, *columns):
    return collect_sorted_rows(spark.range(1).select(*columns))[0]


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (
            cleaning.clean_text,
            {
                " \xa0a b\xa0 ": "a b",
                "\ta\n": "\ta\n",
                "": None,
                " \xa0": None,
                None: None,
            },
        ),
        (cleaning.upper_text, {" citroën ": "CITROËN", " ": None}),
        (cleaning.lower_text, {"COUPÉ\xa0": "coupé", "": None}),
        (
            cleaning.sentence_text,
            {
                "LPG": "Lpg",
                " bio Methanol": "Bio methanol",
                "é": "É",
                "  ": None,
                None: None,
            },
        ),
        (
            cleaning.parse_date,
            {
                " 20240229\xa0": date(2024, 2, 29),
                "00010101": date(1, 1, 1),
                "15821010": date(1582, 10, 10),
            }
            | dict.fromkeys(["20250229", "00000101", "2025115", "202501150"])
            | dict.fromkeys(["2025-01-15", "20250115\n", "٢٠٢٥٠١١٥"]),
        ),
        (
            cleaning.parse_iso_date,
            {"2024-03-09T00:00:00.000": date(2024, 3, 9)}
            | dict.fromkeys(
                ["2024-02-30T00", "0000-01-01", "2024-3-9", " 2024-03-09", None]
            ),
        ),
        (
            cleaning.parse_integer,
            {
                "12.5": 13,
                "-4.5": -5,
                "1e3": 1000,
                "+4": 4,
                "\t5\n": 5,
                ".5": 1,
                "5.": 5,
                "2147483647.4": 2147483647,
            }
            | dict.fromkeys(["0.4" + "9" * 50, "0e400", "1e-999999999"], 0)
            | dict.fromkeys(
                [
                    "2147483647.5",
                    "1e999999999",
                    "37,50",
                    "NaN",
                    "1_000",
                    "٣",
                    "\xa05",
                    "\x015",
                    ".",
                    "",
                ]
            ),
        ),
    ],
)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_conversions_handle_edge_cases_without_raising(spark, rule, expected, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    assert apply_rule(session, rule, expected) == expected


def test_parse_date_accepts_only_valid_calendar_dates(spark):
    def reference_parse_date(text):
        try:
            return date(int(text[:4]), int(text[4:6]), int(text[6:]))
        except ValueError:
            return None

    texts = [
        f"{year}{month:02d}{n:02d}"
        for year in (1900, 2000, 2023)
        for month in range(14)
        for n in range(34)
    ]
    assert apply_rule(spark, cleaning.parse_date, texts) == {
        text: reference_parse_date(text) for text in texts
    }


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("0011559.-+e ", max_size=8), min_size=100, max_size=100))
def test_parse_decimal_matches_python_decimal(spark, texts):
    def reference_parse_decimal(text):
        if (
            not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text)
            or abs(Decimal(text)) >= 9999.995
        ):
            return None
        return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)

    rule = partial(cleaning.parse_decimal, precision=6, scale=2)
    assert apply_rule(spark, rule, texts) == {
        text: reference_parse_decimal(text) for text in texts
    }


@pytest.mark.parametrize(
    ("measure", "operands", "expected"),
    [
        (rounded_percent, (201, 20_000), 1.01),
        (rounded_percent, (3 * 10**12, 9 * 10**12), 33.33),
        (partial(rounded_ratio, decimals=0), (-5, 2), -3.0),
        (rounded_percent, (1, 0), None),
        (percent, (1, 0), None),
    ],
)
def test_measures_round_half_away_from_zero_and_return_null_for_zero_divisor(
    spark, measure, operands, expected
):
    assert evaluate_columns(spark, measure(*map(F.lit, operands))) == (expected,)


def test_surrogate_key_uses_md5_and_distinguishes_null_positions(spark):
    text, null = F.lit("É1"), F.lit(None)
    single_column_key, null_last_key, null_first_key = evaluate_columns(
        spark, surrogate_key(text), surrogate_key(text, null), surrogate_key(null, text)
    )
    assert single_column_key == hashlib.md5("É1".encode()).hexdigest()
    assert null_last_key != null_first_key


def test_tier_lower_bound_is_inclusive(spark):
    expected = {"49": "low", "50": "middle", "999": "middle", "1000": "high"}
    assert (
        apply_rule(
            spark,
            lambda col: assign_tier(
                col.cast("int"), {"middle": 50, "high": 1000}, "low"
            ),
            expected,
        )
        == expected
    )


def test_first_match_returns_default_without_rules(spark):
    assert evaluate_columns(spark, first_match([], otherwise="default")) == ("default",)


def test_differing_fields_is_sorted_and_null_safe(spark):
    left = F.expr("struct(1 AS c, NULL AS b, 1 AS a)")
    right = F.expr("struct(2 AS c, NULL AS b, NULL AS a)")
    assert evaluate_columns(spark, differing_fields(left, right, "cba")) == ("a,c",)


def test_time_functions_use_utc_and_exclusive_bounds(spark):
    timestamp = F.lit(day(60))
    candidates = [day(70), day(50), day(60), day(65), day(1)]
    actual = evaluate_columns(
        spark,
        utc_date(timestamp),
        first_after(timestamp, candidates),
        last_before(timestamp, candidates),
        first_after(timestamp, []),
    )
    assert actual == (date(2026, 3, 1), day(65), day(50), None)


def test_create_small_dataframe_round_trips_values(spark):
    row = (
        "it's a \\ ${spark.master} \\$",
        None,
        True,
        -7,
        1e-9,
        date(1, 2, 3),
        datetime(2026, 1, 5, 2, 3, 4, 5, UTC),
    )
    schema = "a string, b int, c boolean, d bigint, e double, f date, g timestamp"
    assert collect_sorted_rows(create_small_dataframe(spark, schema, [row])) == [row]
