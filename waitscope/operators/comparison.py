"""Compare provinces, groups of provinces and sub-regions with their peers.

Peer groups are keyed by procedure and year. There are only a few hundred groups regardless of data
size, so ranks and medians are computed from value counts to avoid oversized window partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    lit,
    sqrt,
    try_divide,
    when,
)

from waitscope.domain import (
    P50,
    PROVINCIAL_LEVEL,
    REGIONAL_LEVEL,
    REPORT_YEAR,
    SITE_KEY,
    VALUE_COLUMN,
    VOL,
)
from waitscope.functions import labels
from waitscope.functions.exact import (
    cross_difference,
    mean,
    exact_divide,
    rounded_divide,
    round_to_bigint,
)
from waitscope.functions.measures import (
    max_metric_value,
    province_with_min,
    metric_value,
)
from waitscope.operators.detail import sort_facts, with_volume
from waitscope.plans import histograms
from waitscope.plans.joins import lookup_join
from waitscope.plans.ordering import with_row_number
from waitscope.plans.resources import materialize
from waitscope.sources.star import Star

PEER_GROUP_KEYS = ("procedure_name", "data_year")


def provincial_comparison(
    star: Star, procedure: str | None = None, year: int | None = None, metric: str = P50
) -> DataFrame:
    """Rank and grade each value within its procedure and year.

    `procedure` must match exactly. The longest wait has percentile rank 0, the shortest 100.
    """
    star = _filter_by_procedure(star, procedure)
    columns = (
        "wait_time_id",
        *SITE_KEY,
        "metric_id",
        "data_year",
        "province_name",
        VALUE_COLUMN,
    )
    facts = materialize(star.named(metric, years=year).select(*columns))

    # These names come from broadcast joins, so add them after the checkpoint and the volume join.
    def with_catalog_names(df: DataFrame) -> DataFrame:
        return star.join_procedures(star.join_metrics(df))

    facts_with_volume = with_catalog_names(with_volume(star, facts))
    return _with_peer_ranking(facts_with_volume, with_catalog_names(facts)).drop(
        "metric_name"
    )


def rank_against_peers(star: Star, facts: DataFrame) -> DataFrame:
    """Compute `provincial_comparison` for `Star.named` facts of any metrics, with `metric_name`."""
    return _with_peer_ranking(with_volume(star, facts), facts)


def _with_peer_ranking(df: DataFrame, peers: DataFrame) -> DataFrame:
    """Rank the facts in `df` against `peers`. `df` must include dimension names and volume."""
    keys = (*PEER_GROUP_KEYS, "metric_name")
    wait = col(VALUE_COLUMN)
    total = col("group_total")
    size = col("group_size")
    percentile = "int(rint(100 * (group_size - below - frequency) / greatest(group_size - 1, 1)))"
    peer_stats = histograms.cumulative_value_counts(peers, keys, VALUE_COLUMN).select(
        *keys,
        wait,
        histograms.group_mean().alias("national_average"),
        (wait - total / size).cast("decimal(11,2)").alias("variance_from_average"),
        expr(percentile).alias("percentile_rank"),
        labels.peer_grade(wait, total, size).alias("performance_category"),
    )
    return df.join(peer_stats, [*keys, VALUE_COLUMN]).select(
        "wait_time_id",
        *keys,
        "province_name",
        wait.alias("wait_time_days"),
        "national_average",
        "variance_from_average",
        "percentile_rank",
        "performance_category",
        coalesce(round_to_bigint("volume_cases"), lit(0)).alias("volume_cases"),
    )


def comparison_ranking(
    star: Star, procedure: str | None = None, year: int | None = REPORT_YEAR
) -> DataFrame:
    """Return the data for the comparison bar chart, sorted from shortest to longest wait."""
    comparison = provincial_comparison(star, procedure, year)
    return sort_facts(
        comparison, *PEER_GROUP_KEYS, "wait_time_days", "province_name"
    ).selectExpr(
        *PEER_GROUP_KEYS,
        "province_name AS province",
        "wait_time_days AS wait_time",
        "variance_from_average AS variance_from_avg",
        "percentile_rank",
        "performance_category",
        "volume_cases AS volume",
        "CAST(national_average AS decimal(10,1)) AS national_average",
    )


def comparison_summary(
    star: Star, procedure: str | None = None, year: int | None = None
) -> DataFrame:
    """Compute median wait statistics and the best and worst province per procedure and year."""
    wait = col(VALUE_COLUMN)
    min_province_name = F.min("province_name").alias("province_name")
    facts = _get_peer_facts(star, procedure, year)
    counts = materialize(
        histograms.value_counts(facts, PEER_GROUP_KEYS, VALUE_COLUMN, min_province_name)
    )
    stats = (
        histograms.with_cumulative_counts(counts, PEER_GROUP_KEYS, VALUE_COLUMN)
        .groupBy(*PEER_GROUP_KEYS)
        .agg(
            *histograms.moments(VALUE_COLUMN),
            histograms.median(VALUE_COLUMN).alias("median_wait"),
            province_with_min(wait).alias("best_province"),
            F.min(wait).alias("best_wait"),
            province_with_min(-wait).alias("worst_province"),
            F.max(wait).alias("worst_wait"),
        )
    )
    variance_numerator = cross_difference("size", "squares", "total", "total")
    return stats.select(
        *PEER_GROUP_KEYS,
        exact_divide(col("total"), col("size")).alias("national_average"),
        "median_wait",
        sqrt(try_divide(variance_numerator, expr("double(size) * (size - 1)"))).alias(
            "std_dev"
        ),
        expr("worst_wait - best_wait AS wait_range"),
        "best_province",
        "best_wait",
        "worst_province",
        "worst_wait",
    )


def best_worst_ranks(
    star: Star, procedure: str | None = None, year: int | None = None
) -> DataFrame:
    """Rank median waits in both directions per procedure and year, breaking ties by province."""
    tie_keys = [*PEER_GROUP_KEYS, VALUE_COLUMN]
    tie_breakers = ["province_name", "wait_time_id"]
    facts = _get_peer_facts(star, procedure, year).select(*tie_keys, *tie_breakers)
    cumulative_counts = histograms.cumulative_value_counts(
        facts, PEER_GROUP_KEYS, VALUE_COLUMN
    )
    return lookup_join(
        with_row_number(facts, tie_keys, tie_breakers, "place_in_tie"),
        cumulative_counts,
        tie_keys,
    ).selectExpr(
        "wait_time_id",
        *PEER_GROUP_KEYS,
        "province_name",
        f"{VALUE_COLUMN} AS wait_time",
        "below + place_in_tie AS best_rank",
        "group_size - below - frequency + place_in_tie AS worst_rank",
    )


def regional_comparison(
    star: Star, procedure: str | None = None, year: int | None = None
) -> DataFrame:
    """Aggregate median waits and volume by region (group of provinces), procedure and year.

    Each reporting area's volume is counted once, and only if the area also reported a wait.
    """
    wait = metric_value(P50)
    star = _filter_by_procedure(star, procedure)
    facts = star.join_procedures(star.measurements(P50, VOL, years=year))
    site_stats = (
        facts.groupBy(*SITE_KEY, *PEER_GROUP_KEYS)
        .agg(
            F.sum(wait).alias("wait_total"),
            count(wait).alias("wait_count"),
            F.min(wait).alias("shortest"),
            F.max(wait).alias("longest"),
            max_metric_value(VOL).alias("volume"),
        )
        .filter("wait_count > 0")
    )
    return (
        star.join_provinces(site_stats)
        .filter(isnotnull("region"))
        .groupBy(*PEER_GROUP_KEYS, "region")
        .agg(
            rounded_divide(F.sum("wait_total"), F.sum("wait_count")).alias(
                "avg_wait_time"
            ),
            F.min("shortest").alias("min_wait_time"),
            F.max("longest").alias("max_wait_time"),
            count_distinct("province_id").alias("provinces_count"),
            coalesce(round_to_bigint(F.sum("volume")), lit(0)).alias("total_volume"),
        )
    )


def subregion_comparison(star: Star) -> DataFrame:
    """Rank sub-regions within each province and compare them with the province-level wait."""
    keys = ["province_id", "procedure_id", "data_year"]
    waits = star.measurements(P50)
    subregion_waits = (
        star.join_levels(waits, REGIONAL_LEVEL)
        .filter(isnotnull("region_name"))
        .groupBy(*keys, "region_name")
        .agg(F.max(VALUE_COLUMN).alias("wait_days"))
    )
    province_waits = (
        star.join_levels(waits, PROVINCIAL_LEVEL)
        .groupBy(*keys)
        .agg(F.max(VALUE_COLUMN).alias("province_wait"))
    )
    ranks = lookup_join(
        histograms.cumulative_value_counts(subregion_waits, keys, "wait_days"),
        province_waits,
        keys,
    ).select(
        *keys,
        "wait_days",
        col("group_size").alias("subregion_count"),
        histograms.group_mean().alias("subregion_average"),
        expr("below + 1 AS wait_rank"),
        "province_wait",
        expr("wait_days - province_wait AS gap_to_province"),
    )
    return lookup_join(subregion_waits, ranks, [*keys, "wait_days"])


def national_reconciliation(star: Star) -> DataFrame:
    """Reconcile reported national waits and volumes against aggregated provincial values."""
    is_national = col("is_national")
    reported_values = (
        star.join_provinces(
            star.join_levels(star.measurements(P50, VOL)), national=True
        )
        .withColumn("is_national", star.is_national())
        .filter(is_national | (col("level_name") == PROVINCIAL_LEVEL))
        .groupBy("procedure_id", "data_year", "province_id", "is_national")
        .agg(max_metric_value(P50).alias("wait"), max_metric_value(VOL).alias("volume"))
    )
    wait = when(~is_national, col("wait"))
    volume = when(~is_national, col("volume"))
    weight = when(wait.isNotNull(), volume)
    return (
        reported_values.groupBy("procedure_id", "data_year")
        .agg(
            F.max(when(is_national, col("wait"))).alias("national_wait"),
            F.max(when(is_national, col("volume"))).alias("national_volume"),
            count(wait).alias("provinces_reporting"),
            mean(wait).alias("provincial_mean_wait"),
            try_divide(F.sum(wait * weight).cast("double"), F.sum(weight)).alias(
                "weighted_mean_wait"
            ),
            F.sum(volume).alias("provincial_volume"),
        )
        .selectExpr(
            "*",
            "national_wait - weighted_mean_wait AS wait_gap",
            "CAST(national_volume - provincial_volume AS decimal(20,2)) AS volume_gap",
        )
    )


def _get_peer_facts(star: Star, procedure: str | None, year: int | None) -> DataFrame:
    return _filter_by_procedure(star, procedure).named(P50, years=year)


def _filter_by_procedure(star: Star, procedure: str | None) -> Star:
    return (
        star
        if procedure is None
        else star.of_procedures(col("procedure_name") == procedure)
    )
