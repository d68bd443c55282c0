"""Map dashboard filter values to the rows they match.

Filters use case-insensitive substring matching, so a row can match several filter values. An unset
filter matches everything and is represented as null so that it cannot collide with a real name.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from waitscope.functions.text import contains
from waitscope.plans.joins import broadcast_if_small, cross_join_catalog
from waitscope.plans.matching import match_by_substring
from waitscope.sources.star import Star

ALL = "all"
FILTER_COLUMNS = ("chosen_province", "chosen_procedure")

# Indexed by a bitmask of the active filters: province (1) and procedure (2).
_SCOPES = [ALL, "province", "procedure", "pair"]


def expand_province_filters(star: Star) -> DataFrame:
    """Pair each distinct `province_name` with every `chosen_province` that matches it."""
    names = (
        star.provinces.filter(~star.is_national()).select("province_name").distinct()
    )
    filter_values = names.toDF("chosen_province")
    matches = match_by_substring(
        filter_values, "chosen_province", names, "province_name"
    )
    return broadcast_if_small(matches.unionByName(names, allowMissingColumns=True))


def expand_procedure_filters(star: Star) -> DataFrame:
    """Pair each distinct `procedure_name` with every `chosen_procedure` that matches it."""
    names = star.procedures.select("procedure_name").distinct()
    matches = cross_join_catalog(names, names.toDF("chosen_procedure")).filter(
        contains("procedure_name", col("chosen_procedure"))
    )
    return broadcast_if_small(matches.unionByName(names, allowMissingColumns=True))


def with_filter_scope(df: DataFrame) -> DataFrame:
    """Prepend a `scope` column identifying the active filters, and fill unset ones with 'all'."""
    filter_cols = [name for name in FILTER_COLUMNS if name in df.columns]
    scope_index = sum(
        isnotnull(name).cast("int") * (FILTER_COLUMNS.index(name) + 1)
        for name in filter_cols
    )
    return df.select(lit(_SCOPES)[scope_index].alias("scope"), "*").fillna(
        ALL, filter_cols
    )


def filter_by_selection(
    df: DataFrame, province: str | None, procedure: str | None = None
) -> DataFrame:
    """Filter the output of `with_filter_scope` to one province and procedure selection."""
    scope = _SCOPES[(province is not None) + 2 * (procedure is not None)]
    for column, value in zip(
        ("scope", *FILTER_COLUMNS), (scope, province, procedure), strict=True
    ):
        if value is not None:
            df = df.filter(col(column) == value)
    return df.drop("scope", *FILTER_COLUMNS)
