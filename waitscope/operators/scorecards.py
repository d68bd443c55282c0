"""Scorecards that aggregate wait times, compliance and volume at different grains."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_first,
    expr,
    isnotnull,
    when,
)

from waitscope.domain import (
    BENCH,
    CANCER_CATEGORY,
    P50,
    P90,
    PROVINCE_PROCEDURE_COLUMNS,
    REPORT_YEAR,
    VALUE_COLUMN,
    VOL,
)
from waitscope.functions import labels
from waitscope.functions.exact import (
    mean,
    exact_divide,
    rounded_mean,
    rounded_divide,
    round_to_bigint,
)
from waitscope.functions.measures import (
    max_metric_value,
    province_with_min,
    metric_value,
    volume_total,
)
from waitscope.plans.histograms import cumulative_value_counts
from waitscope.plans.joins import lookup_join
from waitscope.plans.resources import materialize
from waitscope.sources.star import Star


def provincial_performance(star: Star) -> DataFrame:
    """Return coverage, mean wait, mean compliance and volume per province across all years."""
    facts_df = star.join_procedures(star.measurements(nulls=True))
    province_stats_df = (
        _pre_aggregate(facts_df, "province_id", "procedure_id")
        .groupBy("province_id")
        .agg(
            count("*").alias("procedures_offered"),
            count_if(col("value_count") > 0).alias("procedures_with_data"),
            exact_divide(*_total_and_count("wait")).alias("avg_median_wait_time"),
            exact_divide(*_total_and_count("compliance")).alias(
                "avg_benchmark_compliance"
            ),
            F.sum("volume").cast("decimal(20,2)").alias("total_procedure_volume"),
            F.max("last_year").alias("latest_data_year"),
        )
    )
    return star.join_provinces(province_stats_df).select(
        "province_code", "province_name", "region", *province_stats_df.columns[1:]
    )


def procedure_performance(star: Star) -> DataFrame:
    """Summarize each procedure across provinces for the latest year."""
    median_wait = metric_value(P50)
    return (
        _get_latest_year_facts(star)
        .groupBy("procedure_name", "procedure_category", "is_surgery")
        .agg(
            count_distinct("province_id").alias("provinces_reporting"),
            mean(median_wait).alias("national_avg_median_wait"),
            F.min(median_wait).alias("best_median_wait"),
            F.max(median_wait).alias("worst_median_wait"),
            mean(metric_value(P90)).alias("national_avg_p90_wait"),
            mean(metric_value(BENCH)).alias("national_benchmark_compliance"),
            volume_total().alias("total_national_volume"),
            F.max("data_year").alias("latest_data_year"),
        )
    )


def surgery_comparison(star: Star) -> DataFrame:
    """Compare surgical and non-surgical procedures for the latest year."""
    procedure_type = when(col("is_surgery"), "Surgical Procedures").otherwise(
        "Non-Surgical Procedures"
    )
    return (
        _get_latest_year_facts(star)
        .groupBy("is_surgery")
        .agg(
            procedure_type.alias("procedure_type"),
            count_distinct("procedure_id").alias("procedure_count"),
            mean(metric_value(P50)).alias("avg_median_wait"),
            mean(metric_value(P90)).alias("avg_p90_wait"),
            mean(metric_value(BENCH)).alias("avg_benchmark_compliance"),
            volume_total().alias("total_volume"),
        )
    )


def regional_performance(star: Star) -> DataFrame:
    """Summarize each region (group of provinces) for the latest year."""
    median_wait = metric_value(P50)
    return (
        _get_latest_year_facts(star)
        .filter(isnotnull("region"))
        .groupBy("region")
        .agg(
            count_distinct("province_id").alias("provinces_in_region"),
            count_distinct("procedure_id").alias("procedures_tracked"),
            mean(median_wait).alias("avg_median_wait"),
            F.min(median_wait).alias("best_median_wait"),
            F.max(median_wait).alias("worst_median_wait"),
            mean(metric_value(BENCH)).alias("avg_benchmark_compliance"),
            volume_total().alias("total_regional_volume"),
        )
    )


def cancer_surgery_waits(star: Star) -> DataFrame:
    """Pivot the four metrics per cancer surgery, province and year, and add a performance status."""
    return (
        star.of_procedures(col("procedure_category") == CANCER_CATEGORY)
        .named()
        .groupBy(*PROVINCE_PROCEDURE_COLUMNS, "data_year")
        .agg(
            max_metric_value(P50).alias("median_wait_days"),
            max_metric_value(P90).alias("p90_wait_days"),
            max_metric_value(BENCH).alias("benchmark_compliance"),
            max_metric_value(VOL).alias("annual_volume"),
        )
        .filter(isnotnull("median_wait_days"))
        .withColumn(
            "performance_status", labels.cancer_wait_status(col("median_wait_days"))
        )
    )


def procedure_statistics(
    star: Star, procedure: str | None = None, year: int | None = None
) -> DataFrame:
    """Summarize each procedure and year, including the best and worst province.

    Rows are sorted by year, then by descending mean wait. `procedure` is a case-insensitive
    substring filter on the name.
    """
    stats_df = unsorted_procedure_statistics(star, procedure, year)
    sorted_df = stats_df.orderBy(
        "data_year", desc_nulls_first("unrounded_wait"), "procedure_name"
    )
    return sorted_df.drop("unrounded_wait")


def unsorted_procedure_statistics(
    star: Star, procedure: str | None = None, year: int | None = None
) -> DataFrame:
    """Return the `procedure_statistics` rows unsorted, with an extra `unrounded_wait` column."""
    group_keys = ("procedure_name", "procedure_category", "data_year")
    star = star.searching_procedures(procedure)
    facts_df = star.join_procedures(star.measurements(years=year, nulls=True))
    shortest_wait = col("shortest_wait")
    longest_wait = col("longest_wait")
    mean_compliance = rounded_divide(*_total_and_count("compliance"))
    return (
        star.join_provinces(_pre_aggregate(facts_df, *group_keys, "province_id"))
        .groupBy(*group_keys)
        .agg(
            round_to_bigint(F.sum("volume")).alias("total_national_volume"),
            rounded_divide(*_total_and_count("wait")).alias("avg_median_wait_time"),
            F.min(shortest_wait).alias("min_median_wait_time"),
            F.max(longest_wait).alias("max_median_wait_time"),
            count(shortest_wait).alias("provinces_reporting"),
            province_with_min(shortest_wait).alias("best_performing_province"),
            province_with_min(-longest_wait).alias("worst_performing_province"),
            mean_compliance.alias("national_benchmark_compliance"),
            exact_divide(*_total_and_count("wait")).alias("unrounded_wait"),
        )
    )


def province_scorecard(star: Star, year: int = REPORT_YEAR) -> DataFrame:
    """Return each province's peer grade counts, year-over-year changes and compliance rank."""
    is_current_year = col("data_year") == year
    province_procedure_df = star.join_provinces(
        star.measurements(P50, BENCH, years=(year - 1, year))
        .groupBy("province_id", "procedure_id")
        .agg(
            F.max(when(is_current_year, metric_value(P50))).alias("wait"),
            F.max(when(~is_current_year, metric_value(P50))).alias("earlier_wait"),
            F.max(when(is_current_year, metric_value(BENCH))).alias("compliance"),
        )
    )
    peer_totals_df = province_procedure_df.groupBy("procedure_id").agg(
        F.sum("wait").alias("peer_total"), count("wait").alias("peer_count")
    )
    median_wait = col("wait")
    grade = labels.peer_grade(median_wait, col("peer_total"), col("peer_count"))
    scorecards_df = materialize(
        lookup_join(province_procedure_df, peer_totals_df, ["procedure_id"])
        .withColumn("grade", when(median_wait.isNotNull(), grade))
        .groupBy("province_id", "province_name")
        .agg(
            count(median_wait).alias("procedures_rated"),
            expr("count_if(grade = 'Excellent') AS excellent_count"),
            expr("count_if(grade = 'Needs Improvement') AS needs_improvement_count"),
            expr("count_if(wait < earlier_wait) AS improved_count"),
            expr("count_if(wait > earlier_wait) AS worsened_count"),
            rounded_mean("compliance").alias("avg_compliance"),
        )
        .filter("procedures_rated > 0")
    )
    ranks_df = cumulative_value_counts(scorecards_df, [], "avg_compliance").selectExpr(
        "avg_compliance", "group_size - below - frequency + 1 AS compliance_rank"
    )
    return lookup_join(scorecards_df, ranks_df, ["avg_compliance"])


def dashboard_summary(star: Star) -> DataFrame:
    """Return the dashboard's five headline metrics as strings with units."""
    return format_summary_cards(_compute_headline_metrics(star))


def format_summary_cards(metrics_df: DataFrame) -> DataFrame:
    """Unpivot a single row of five numeric metrics into the `dashboard_summary` format."""
    return metrics_df.selectExpr("""stack(5,
            'Total Procedures Tracked', string(procedures), 'procedures',
            'Provinces Reporting', string(provinces), 'provinces',
            'Latest Data Year', string(latest_year), 'year',
            'Total Data Points', string(data_points), 'records',
            'Average National Median Wait', string(mean_wait), 'days'
        ) AS (metric, value, unit)""")


def summary_stats(star: Star) -> DataFrame:
    """Return a short form of `dashboard_summary` with only the procedure and province counts."""
    return _compute_headline_metrics(star).selectExpr("""stack(2,
            'Total Procedures', string(procedures),
            'Provinces Reporting', string(provinces)
        ) AS (metric, value)""")


def _compute_headline_metrics(star: Star) -> DataFrame:
    latest_year = star.latest_year()
    is_median = col("metric_id") == star.metric_id(P50)
    return (
        star.join_provinces(star.facts.filter(col("data_year") == latest_year))
        .agg(
            count_distinct("province_id").alias("provinces"),
            rounded_mean(when(is_median, col(VALUE_COLUMN))).alias("mean_wait"),
        )
        .withColumns(
            {
                "procedures": star.procedures.agg(count("*")).scalar(),
                "latest_year": latest_year,
                "data_points": star.facts.agg(count(VALUE_COLUMN)).scalar(),
            }
        )
    )


def _pre_aggregate(facts_df: DataFrame, *keys: str) -> DataFrame:
    """Compute partial aggregates by `keys` so that far fewer rows reach the province join."""
    median_wait = metric_value(P50)
    compliance = metric_value(BENCH)
    return facts_df.groupBy(*keys).agg(
        count(VALUE_COLUMN).alias("value_count"),
        F.sum(median_wait).alias("wait_total"),
        count(median_wait).alias("wait_count"),
        F.min(median_wait).alias("shortest_wait"),
        F.max(median_wait).alias("longest_wait"),
        F.sum(compliance).alias("compliance_total"),
        count(compliance).alias("compliance_count"),
        volume_total().alias("volume"),
        F.max("data_year").alias("last_year"),
    )


def _total_and_count(prefix: str) -> tuple[Column, Column]:
    return F.sum(f"{prefix}_total"), F.sum(f"{prefix}_count")


def _get_latest_year_facts(star: Star) -> DataFrame:
    return star.named(nulls=True).filter(col("data_year") == star.latest_year())
