"""Helpers for free-text input: missing-value markers, whitespace, number parsing and name search."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    concat_ws,
    find_in_set,
    like,
    lit,
    lower,
    md5,
    regexp_extract,
    replace,
    signum,
    when,
)

# Strings that spreadsheets and pandas use for missing values.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    " \t\n\x0b\x0c\r\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Stricter than a cast, which also accepts '12d', 'NaN' and hexadecimal notation.
_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_PADDED_NUMBER = rf"\A[{WHITE_SPACE}]*+({_NUMBER})[{WHITE_SPACE}]*+\z"

_MAX_AMOUNT = 1e15
_MIN_AMOUNT = 1e-3


def is_filled(cell: Column) -> Column:
    """Return whether the untrimmed cell is not a missing-value marker, or null for null input."""
    return find_in_set(cell, lit(",".join(MISSING_MARKERS))) == 0


def null_if_missing(cell: Column) -> Column:
    """Replace missing-value markers with null."""
    return when(is_filled(cell), cell)


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def to_number(text: Column | str) -> Column:
    """Parse the text as a finite double, returning null if it is not one."""
    number = _extract_number_text(text).try_cast("double")
    return when(F.abs(number) < float("inf"), number)


def is_number_between(text: Column | str, low: int, high: int) -> Column:
    """Return whether the text is a number in the inclusive range, or null if it is not numeric.

    Use this in filters, where Spark would re-parse the text for each reference to `to_number`.
    """
    return (
        F.abs(_extract_number_text(text).try_cast("double") - (low + high) / 2)
        <= (high - low) / 2
    )


def round_to_hundredths(text: Column | str, number: Column) -> Column:
    """Round numeric text to two decimal places, with ties rounded away from zero.

    `number` must be `to_number(text)`. Rounding uses the decimal text because the double would
    turn 1.005 into 1.00. Values too large to store are clamped and keep their sign.
    """
    magnitude = F.abs(number)
    return (
        when(
            magnitude >= _MAX_AMOUNT,
            (signum(number) * _MAX_AMOUNT).cast("decimal(18,2)"),
        )
        .when(
            magnitude >= _MIN_AMOUNT,
            _extract_number_text(text).try_cast("decimal(18,2)"),
        )
        .when(number.isNotNull(), 0)
    )


def contains(name: Column | str, search_term: Column) -> Column:
    """Return whether the name contains the search term, ignoring case.

    The wildcard `%` matches any text and `_` matches one character; neither can be escaped.
    """
    name = lower(name)
    search_term = lower(search_term)
    pattern = concat(lit("%"), replace(search_term, lit("\\"), lit("\\\\")), lit("%"))
    # LIKE recompiles its pattern for every row, so use a substring match if there is no wildcard.
    has_wildcard = search_term.contains("%") | search_term.contains("_")
    return when(has_wildcard, like(name, pattern)).otherwise(name.contains(search_term))


def format_fixed_point(number: Column, decimals: int) -> Column:
    """Format a number with `decimals` decimal places and no separators, or as 'N/A' if null."""
    return coalesce(
        number.try_cast(f"decimal(38,{decimals})").cast("string"), lit("N/A")
    )


def deterministic_id(*parts: Column | str) -> Column:
    """Derive an id from `parts` alone, so that task retries produce the same ids."""
    return md5(concat_ws("\x1f", *parts))


def get_error_message(error: Exception) -> str:
    """Return the exception message without any JVM stack frames."""
    lines = (line for line in str(error).splitlines() if not line.startswith("\t"))
    return "\n".join(lines).strip() or type(error).__name__


def _extract_number_text(text: Column | str) -> Column:
    return regexp_extract(text, _PADDED_NUMBER, 1)
