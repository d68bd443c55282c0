"""Tests for cleaning and parsing manually entered text."""

import math
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from waitscope.functions import text
from waitscope.functions.exact import percent_change
from waitscope.sources.tables import create_literal_table


def evaluate(spark, column_fn, cells):
    df = create_literal_table(spark, {"cell": "string"}, [[cell] for cell in cells])
    return [row[0] for row in df.select(column_fn(col("cell"))).collect()]


def hundredths(cell):
    return text.round_to_hundredths(cell, text.to_number(cell))


def test_missing_value_markers_require_exact_match(spark):
    cells = ["N/A", "", None, " N/A", "none", " "]
    assert evaluate(spark, text.null_if_missing, cells) == [
        None,
        None,
        None,
        " N/A",
        "none",
        " ",
    ]


def test_trimming_removes_only_unicode_whitespace(spark):
    zero_width = "\N{ZERO WIDTH SPACE}"
    cells = [
        "\t\N{NO-BREAK SPACE}a  b\N{EM SPACE}\n",
        text.WHITE_SPACE,
        f"{zero_width}à",
        "\x01a",
    ]
    assert evaluate(spark, text.trimmed, cells) == [
        "a  b",
        "",
        f"{zero_width}à",
        "\x01a",
    ]


def test_number_parsing_is_strict(spark):
    valid_cases = {
        "+8": 8,
        "5.": 5,
        ".5": 0.5,
        "1.250E+01": 12.5,
        " -1\xa0": -1,
        "1e-400": 0,
    }
    invalid_inputs = [
        "12d",
        "1f",
        "1,034",
        "0x1p3",
        "NaN",
        "inf",
        "1e999",
        ".",
        "1e",
        "1 2",
        "١",
        "\x011",
        None,
    ]
    assert evaluate(spark, text.to_number, valid_cases) == list(valid_cases.values())
    assert evaluate(spark, text.to_number, invalid_inputs) == [None] * len(
        invalid_inputs
    )


def test_rounding_uses_exact_decimal_digits(spark):
    cases = {
        "1.005": "1.01",
        "2.675": "2.68",
        "-0.005": "-0.01",
        "12.344999999999999999": "12.34",
    }
    assert evaluate(spark, hundredths, cases) == [
        Decimal(value) for value in cases.values()
    ]


def test_extreme_exponents_do_not_hang_or_lose_sign(spark):
    tiny, zero, huge, negative = evaluate(
        spark, hundredths, ["1e-999999999", "0e99", "1e300", "-1e30"]
    )
    assert tiny == zero == 0
    assert huge >= 10**8 and negative < 0


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    cells=st.lists(st.text("0123456789.+-eE d", max_size=7), min_size=100, max_size=100)
)
def test_rounding_matches_decimal_arithmetic(spark, cells):
    for cell, actual in zip(cells, evaluate(spark, hundredths, cells), strict=True):
        is_number = re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", cell)
        if not is_number or math.isinf(float(cell)):
            assert actual is None
        elif abs(float(cell)) < 1e15:
            assert actual == Decimal(cell).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_contains_ignores_case_and_supports_like_wildcards_without_escaping(spark):
    cases = {
        "ÎLE": True,
        "î_e": True,
        "n%e": True,
        "": True,
        "ile": False,
        "\\_": False,
        "w\\ ": False,
    }
    actual = evaluate(
        spark, lambda pattern: text.contains(lit("New Île"), pattern), cases
    )
    assert actual == list(cases.values())


def test_fixed_point_format_has_no_thousands_separators(spark):
    formatted = evaluate(
        spark,
        lambda cell: text.format_fixed_point(cell.cast("double"), 1),
        ["12345", None],
    )
    assert formatted == ["12345.0", "N/A"]


def test_percent_change_from_zero(spark):
    schema = {"old": "int", "new": "int"}
    df = create_literal_table(spark, schema, [(0, 5), (0, 0), (0, None), (8, 10)])
    old, new = col("old"), col("new")
    changes_df = df.select(
        percent_change(old, new), percent_change(old, new, infinite_from_zero=True)
    )
    assert changes_df.collect() == [(None, math.inf), (None, 0), (None, None), (25, 25)]
