"""Tests for column expressions, including boundary values."""

import math
from datetime import date
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit

from tests.comparing import collect_rows
from tillhouse.functions import classes, dates, money, parsing, text


def assert_maps(spark, func, cases, kind="string"):
    """Assert that ``func`` maps each key of ``cases``, cast from string to type ``kind``, to its expected value."""
    df = spark.createDataFrame([(value,) for value in cases], "given string")
    assert (
        dict(collect_rows(df.select("given", func(F.col("given").cast(kind))))) == cases
    )


def test_date_parsing_is_strict(spark):
    valid = {
        "1/5/2020": date(2020, 1, 5),
        "02/29/2024": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
    }
    invalid = [
        "2/30/2024",
        "2024-1-05",
        "1/5/20",
        " 1/5/2020",
        "1/5/2020\n",
        "2020",
        "1/1/0000",
        "",
        None,
    ]
    assert_maps(spark, parsing.parse_date, {**valid, **dict.fromkeys(invalid)})


def test_time_parsing_is_strict(spark):
    valid = {"9:08": "09:08:00", "00:00": "00:00:00", "23:59": "23:59:00"}
    assert_maps(
        spark,
        parsing.parse_time,
        {**valid, **dict.fromkeys(["24:00", "9:8", "1:05 PM", "9:08:00", "", None])},
    )


def test_number_parsing_is_strict(spark):
    valid = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.0049": Decimal("1.00"),
        "007": Decimal(7),
    }
    invalid = ["12,50", "$18.40", "1e3", "+1", "1.", ".5", " 1", "1" * 17, ""]
    assert_maps(
        spark,
        lambda col: parsing.parse_number(col, "decimal(18,2)"),
        {**valid, **dict.fromkeys(invalid)},
    )
    assert_maps(
        spark,
        lambda col: parsing.parse_number(col, "int"),
        {"-3": -3, "3.0": None, "2147483648": None},
    )


def test_split_cells_follows_csv_quoting_rules(spark):
    valid = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","""",""': ["a,b", '"', ""],
        ' a ,\\,"\\"': [" a ", "\\", "\\"],
        '"' + '""' * 50_000 + '"' + "," * 50_000: ['"' * 50_000] + [""] * 50_000,
    }
    assert_maps(
        spark,
        parsing.split_cells,
        {**valid, **dict.fromkeys(['"open', 'a"b', '"a"b', ' "a"'])},
    )


def test_calendar_fields(spark):
    def concat_fields(day):
        features = dates.calendar_features(day).values()
        return concat_ws(
            " ",
            dates.date_key(day),
            dates.weekday_name(day),
            *features,
            dates.week_start(day),
        )

    cases = {
        "2024-01-07": "20240107 Sunday 6 1 1 1 2024-01-01",
        "2024-01-08": "20240108 Monday 0 0 1 2 2024-01-08",
        "1969-12-31": "19691231 Wednesday 2 0 12 5 1969-12-29",
    }
    assert_maps(spark, concat_fields, cases, "date")


def test_utc_date_ignores_session_time_zone(spark):
    cases = {
        "2024-03-04 23:59:59.999999Z": date(2024, 3, 4),
        "2024-03-05 00:00:00Z": date(2024, 3, 5),
        "1969-12-31 12:00:00Z": date(1969, 12, 31),
    }
    assert_maps(spark, dates.utc_date, cases, "timestamp")


def test_category_thresholds_are_exclusive_and_null_defaults_to_last_category(spark):
    prices = {
        "29.99": "Budget",
        "30": "Medium",
        "69.99": "Medium",
        "70": "Premium",
        None: "Premium",
    }
    assert_maps(spark, classes.price_category, prices, "decimal(18,2)")
    revenues = {
        "60000": "Economy",
        "60000.01": "Standard",
        "80000": "Standard",
        "80000.01": "Premium",
    }
    assert_maps(spark, classes.revenue_segment, revenues, "decimal(28,2)")
    methods = {
        "Ewallet": "Digital",
        "Credit card": "Digital",
        "ewallet": "Cash",
        None: "Cash",
    }
    assert_maps(spark, classes.payment_type, methods)
    rating_sums = {"17.9": 80, "18.0": 50, "20.9": 50, "21.0": 20, None: 20}
    assert_maps(
        spark,
        lambda total: classes.churn_risk(total, lit(3)).risk_score,
        rating_sums,
        "decimal(18,1)",
    )


def test_report_number_formatting(spark):
    assert_maps(
        spark,
        text.dollars,
        {"1234.56": "$1,234.56", "-5": "$-5.00", None: None},
        "decimal(28,2)",
    )
    whole_dollars = {"1234.5": "$1,234", "1235.5": "$1,236", "-0.4": "$0"}
    assert_maps(spark, lambda value: text.dollars(value, 0), whole_dollars, "double")
    assert_maps(
        spark,
        lambda value: text.format_fixed_point(value, 3),
        {"-0.0001": "0.000", "-1234.5": "-1234.500"},
        "double",
    )
    assert_maps(spark, text.percent, {"12.34": "12.3%"}, "double")


_CENTS = st.integers(-400, 400) | st.integers(-(10**17), 10**17)
_COUNTS = st.integers(0, 8) | st.integers(1, 10**13)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(_CENTS, _COUNTS), min_size=150, max_size=150))
def test_rounded_quotient_matches_exact_arithmetic(spark, pairs):
    ties = [(1, 2), (3, 2), (-5, 2), (5 * 10**12 - 1, 10**13), (5 * 10**12 + 1, 10**13)]
    df = spark.createDataFrame(
        [(Decimal(cents) / 100, n) for cents, n in pairs + ties],
        "a decimal(28,2), n long",
    )
    half_up_col, half_even_col = (
        money.rounded_quotient(F.col("a"), F.col("n"), 2, half_even)
        for half_even in (False, True)
    )
    for amount, count, actual_half_up, actual_half_even in df.select(
        "a", "n", half_up_col, half_even_col
    ).collect():
        if count == 0:
            assert actual_half_up is None and actual_half_even is None
        else:
            cents = Fraction(amount) * 100 / count
            assert actual_half_even * 100 == round(cents)
            assert actual_half_up * 100 == math.floor(abs(cents) + Fraction(1, 2)) * (
                1 if cents > 0 else -1
            )
