"""Benchmark and target compliance metrics.

*Benchmark* compliance is reported by the provinces: the percentage of cases treated on time.
*Target* compliance is a score computed here from the median wait and a target in days.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from waitscope.domain import (
    BENCH,
    COMPLIANCE_FAILING_THRESHOLD,
    COMPLIANCE_GOAL,
    P50,
    P90,
    PROVINCE_PROCEDURE_COLUMNS,
    SITE_KEY,
    VALUE_COLUMN,
    VOL,
)
from waitscope.functions import labels
from waitscope.functions.exact import mean, round_to_bigint
from waitscope.functions.measures import (
    max_metric_value,
    min_value_by_rank,
    metric_value,
)
from waitscope.sources.star import Star


def benchmark_analysis(
    star: Star, province: str | None = None, year: int | None = None
) -> DataFrame:
    """Return reported compliance, wait times and volume per province, procedure and year.

    `province` filters names by case-insensitive substring match.
    """
    compliance = col("benchmark_compliance")
    shortfall = greatest(COMPLIANCE_GOAL - compliance, lit(0))
    return (
        star.named(years=year, province=province)
        .groupBy(*PROVINCE_PROCEDURE_COLUMNS, "data_year")
        .agg(
            max_metric_value(BENCH).alias("benchmark_compliance"),
            max_metric_value(P50).alias("median_wait_time"),
            max_metric_value(P90).alias("p90_wait_time"),
            coalesce(round_to_bigint(max_metric_value(VOL)), lit(0)).alias(
                "total_volume"
            ),
        )
        .filter(compliance.isNotNull())
        .withColumns(
            {
                "compliance_category": labels.compliance_grade(compliance),
                "compliance_target": lit(COMPLIANCE_GOAL),
                "improvement_needed": shortfall.cast("decimal(11,2)"),
            }
        )
    )


def compliance_assessments(
    star: Star, province: str | None = None, year: int | None = None
) -> DataFrame:
    """Compute only the compliance column of `benchmark_analysis`, reading a single metric."""
    benchmark_facts = star.named(BENCH, years=year, province=province)
    return benchmark_facts.groupBy(*PROVINCE_PROCEDURE_COLUMNS, "data_year").agg(
        F.max(VALUE_COLUMN).alias("benchmark_compliance")
    )


def benchmark_summary(
    star: Star, province: str | None = None, year: int | None = None
) -> DataFrame:
    """Compute the mean reported compliance and assessment counts by grade for each year."""
    compliance = col("benchmark_compliance")
    grade_counts = [
        count_if(col("grade") == grade).alias(grade.lower())
        for grade in labels.COMPLIANCE_GRADES
    ]
    return (
        compliance_assessments(star, province, year)
        .withColumn("grade", labels.compliance_grade(compliance))
        .groupBy("data_year")
        .agg(
            count("*").alias("total_procedures"),
            mean(compliance).alias("avg_compliance"),
            count_if(compliance >= COMPLIANCE_GOAL).alias("procedures_above_90pct"),
            count_if(compliance < COMPLIANCE_FAILING_THRESHOLD).alias(
                "procedures_below_50pct"
            ),
            *grade_counts,
        )
    )


def target_score(wait: Column, target_days: Column) -> Column:
    """Score 100 within target, 100 * target / wait above it, or 0 if wait is null or target <= 0."""
    return (
        when(wait.isNull() | (target_days <= 0), 0.0)
        .when(wait <= target_days, 100.0)
        .otherwise(target_days * 10000.0 / (wait * 100))
    )


def target_compliance(star: Star) -> DataFrame:
    """Score the latest median wait of each province and procedure against its target.

    A suppressed (null) latest wait scores 0. The national total is also scored, and `volume` covers
    all years. Facts are pre-aggregated to one row per reporting area before any join or sort.
    """
    negated_year = when(col("metric_code") == P50, -col("data_year"))
    site_stats = (
        star.measurements(P50, VOL, nulls=True)
        .groupBy(*SITE_KEY)
        .agg(
            F.min(negated_year).alias("age"),
            min_value_by_rank(negated_year, col(VALUE_COLUMN)).alias("wait"),
            F.sum(metric_value(VOL)).alias("volume"),
        )
    )
    recency_sort_key = struct(
        "age",
        "reporting_level_id",
        "region_name",
        isnull("wait").alias("is_withheld"),
        "wait",
    )
    wait = col("latest.wait")
    return (
        star.join_provinces(
            star.join_targets(star.join_procedures(site_stats)), national=True
        )
        .groupBy(*PROVINCE_PROCEDURE_COLUMNS, "target_days")
        .agg(
            F.min(when(isnotnull("age"), recency_sort_key)).alias("latest"),
            coalesce(F.sum("volume"), lit(0)).cast("decimal(20,2)").alias("volume"),
        )
        .filter(isnotnull("latest"))
        .withColumn("benchmark_compliance", target_score(wait, col("target_days")))
        .select(
            *PROVINCE_PROCEDURE_COLUMNS,
            col("target_days").alias("benchmark_target"),
            (-col("latest.age")).alias("data_year"),
            wait.alias("median_wait_time"),
            "benchmark_compliance",
            labels.compliance_grade(col("benchmark_compliance")).alias(
                "compliance_category"
            ),
            "volume",
        )
    )


def target_report(scores: DataFrame) -> DataFrame:
    """Aggregate the output of `target_compliance` overall, by grade and by procedure."""
    score = col("benchmark_compliance")
    sections_expr = """stack(3,
        'overall', 'all', 'category', compliance_category, 'procedure', procedure_name
    ) AS (section, group_name)"""
    return (
        scores.selectExpr("*", sections_expr)
        .groupBy("section", "group_name")
        .agg(
            count("*").alias("total_assessments"),
            avg(score).alias("avg_compliance"),
            count_if(score >= COMPLIANCE_GOAL).alias("above_90"),
            count_if(score < COMPLIANCE_FAILING_THRESHOLD).alias("below_50"),
            mean("median_wait_time").alias("avg_median_wait"),
            F.sum("volume").cast("decimal(20,2)").alias("total_volume"),
        )
    )
