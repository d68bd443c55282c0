"""Map source names to dimension IDs. Duplicate member names resolve to the lowest ID."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, isnull, lit, lower, when

from waitscope.plans.joins import broadcast_catalog, broadcast_if_small, lookup_join
from waitscope.plans.matching import first_substring_match
from waitscope.plans.resources import materialize
from waitscope.sources.star import Star

DIMENSION_IDS = ("province_id", "procedure_id", "metric_id", "reporting_level_id")
UNMAPPED_REASON = "Missing dimension mapping"


def map_dimension_keys(star: Star, df: DataFrame) -> DataFrame:
    """Add dimension IDs to cleaned rows by exact name, setting `reject_reason` if any is unmapped."""
    levels_df = star.levels.selectExpr(
        "level_id AS reporting_level_id", "level_name AS reporting_level"
    )
    lookups = (
        (star.procedures, "procedure_name", "procedure_id"),
        (star.metrics, "metric_name", "metric_id"),
        (levels_df, "reporting_level", "reporting_level_id"),
    )
    for dimension_df, name_column, id_column in lookups:
        df = lookup_join(
            df,
            broadcast_catalog(_min_id_by_name(dimension_df, name_column, id_column)),
            [name_column],
        )
    province_ids_df = _min_id_by_name(star.provinces, "province_name", "province_id")
    is_unmapped = expr(" OR ".join(f"{column} IS NULL" for column in DIMENSION_IDS))
    return lookup_join(df, province_ids_df, ["province_name"]).withColumn(
        "reject_reason", when(is_unmapped, UNMAPPED_REASON)
    )


def split_rejected(mapped_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of `map_dimension_keys` into accepted and rejected rows."""
    is_accepted = isnull("reject_reason")
    return mapped_df.filter(is_accepted).drop("reject_reason"), mapped_df.filter(
        ~is_accepted
    )


def resolve_procedure_metric(star: Star, df: DataFrame) -> DataFrame:
    """Add `procedure_id` and `metric_id` using a case-insensitive name lookup."""
    lookups = (
        (star.procedures, "procedure_name", "procedure_id"),
        (star.metrics, "metric_name", "metric_id"),
    )
    for dimension_df, name_column, id_column in lookups:
        normalized_name = lower(name_column).alias("_spelling")
        ids_df = broadcast_catalog(
            _min_id_by_name(dimension_df, normalized_name, id_column)
        )
        df = lookup_join(df.select("*", normalized_name), ids_df, ["_spelling"]).drop(
            "_spelling"
        )
    return df


def resolve_province(star: Star, df: DataFrame) -> DataFrame:
    """Add `province_id` and `match_kind` to rows with a free-text `province_name`.

    Matching is case-insensitive. An equal name is an 'exact' match; otherwise, a name that
    contains the input is a 'partial' match. Each distinct lowercased input is resolved once.
    """
    normalized_name = lower("province_name").alias("_spelling")
    provinces_df = star.provinces.select("province_id", "province_name")
    input_names_df = df.select(normalized_name).distinct()
    province_ids_df = _min_id_by_name(provinces_df, normalized_name, "province_id")
    names_df = materialize(
        lookup_join(input_names_df, province_ids_df, ["_spelling"])
    ).filter("_spelling != ''")
    exact_df = names_df.filter(isnotnull("province_id")).withColumn(
        "match_kind", lit("exact")
    )
    unmatched_df = names_df.filter(isnull("province_id"))
    partial_df = first_substring_match(
        unmatched_df, "_spelling", provinces_df, "province_name", "province_id"
    )
    matches_df = exact_df.unionByName(
        partial_df.withColumn("match_kind", lit("partial"))
    )
    resolved_df = lookup_join(
        df.select("*", normalized_name), broadcast_if_small(matches_df), ["_spelling"]
    )
    return resolved_df.drop("_spelling").fillna({"match_kind": "none"})


def _min_id_by_name(
    dimension_df: DataFrame, name_column: Column | str, id_column: str
) -> DataFrame:
    return dimension_df.groupBy(name_column).agg(F.min(id_column).alias(id_column))
