"""Rules that derive findings, alerts and recommendations from recent wait times."""

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    format_string,
    isnotnull,
    lit,
    printf,
    row_number,
    struct,
    when,
)

from waitscope import schemas
from waitscope.domain import (
    COMPLIANCE_ALERT_THRESHOLD,
    P50,
    PROVINCE_PROCEDURE_COLUMNS,
    RECENT_YEARS,
    SERIES_SORT_COLUMNS,
    VALUE_COLUMN,
    YearRange,
)
from waitscope.functions.exact import rounded_mean
from waitscope.operators.choices import (
    FILTER_COLUMNS,
    expand_procedure_filters,
    expand_province_filters,
    with_filter_scope,
)
from waitscope.operators.compliance import compliance_assessments
from waitscope.operators.trends import fit_trends
from waitscope.plans.joins import lookup_join
from waitscope.plans.resources import materialize
from waitscope.sources.star import Star

# Waits above HIGH_WAIT_FACTOR times the mean are high; the top N of them get a recommendation.
HIGH_WAIT_FACTOR = Decimal("1.5")
MAX_RECOMMENDATIONS = 3

INSIGHT_COLUMNS: schemas.Columns = {
    "kind": "string",
    "rule": "string",
    "position": "int",
    "province_name": "string",
    "procedure_name": "string",
    "figure": "double",
    "message": "string",
}


def find_high_wait_outliers(
    waits_df: DataFrame, *, longest_first: bool = False
) -> DataFrame:
    """Return the latest year's high waits, flagging the first `MAX_RECOMMENDATIONS` as recommended.

    Rows are ranked by province and procedure name, or by descending wait if `longest_first` is set.
    """
    high_waits_df = materialize(
        _filter_high_waits(
            waits_df.select(
                "wait_time_id", *PROVINCE_PROCEDURE_COLUMNS, "data_year", VALUE_COLUMN
            )
        )
    )
    top_n_df = high_waits_df.orderBy(
        *_recommendation_order(longest_first), "wait_time_id"
    ).limit(MAX_RECOMMENDATIONS)
    recommended_ids = top_n_df.agg(collect_list("wait_time_id")).scalar()
    return high_waits_df.select(
        "wait_time_id",
        *PROVINCE_PROCEDURE_COLUMNS,
        "data_year",
        col(VALUE_COLUMN).alias("wait_time_value"),
        _latest_year_mean().alias("overall_average"),
        array_contains(recommended_ids, col("wait_time_id")).alias("is_recommended"),
    )


def generate_insights(
    star: Star,
    province: str | None = None,
    procedure: str | None = None,
    years: YearRange = RECENT_YEARS,
    *,
    longest_first: bool = False,
) -> DataFrame:
    """Return one row per insight triggered for the selected provinces and procedures.

    `province` and `procedure` are case-insensitive substring filters on the names. Compliance is
    evaluated only when `procedure` is given, and then covers all procedures in the last of `years`.
    """
    waits_df = _materialize_rule_inputs(
        star.named(P50, years=years, province=province, procedure=procedure)
    )
    insight_dfs = _wait_insights(
        [], fit_trends(waits_df), _filter_high_waits(waits_df), longest_first
    )
    if procedure is not None:
        compliance_df = compliance_assessments(star, province, years[1]).agg(
            _mean_compliance()
        )
        insight_dfs.append(_compliance_insights(compliance_df))
    return _union_insights([], insight_dfs)


def insights_by_choice(star: Star, years: YearRange = RECENT_YEARS) -> DataFrame:
    """Return `generate_insights` rows for every filter: a province, a procedure, both or neither.

    Trends and totals are computed once per series. Only those results and each series'
    latest-year waits are replicated across the matching filter combinations.
    """
    waits_df = _materialize_rule_inputs(star.named(P50, years=years))
    province_filters_df = expand_province_filters(star)
    procedure_filters_df = expand_procedure_filters(star)

    def join_province_filters(df: DataFrame) -> DataFrame:
        return lookup_join(df, province_filters_df, ["province_name"], "inner")

    def join_all_filters(df: DataFrame) -> DataFrame:
        return lookup_join(
            join_province_filters(df), procedure_filters_df, ["procedure_name"], "inner"
        )

    series_totals_df = _latest_year_totals(waits_df, PROVINCE_PROCEDURE_COLUMNS).select(
        *PROVINCE_PROCEDURE_COLUMNS, "latest.*"
    )
    filter_totals_df = materialize(
        _rollup_latest_year(join_all_filters(series_totals_df), FILTER_COLUMNS)
    )
    latest_waits_df = lookup_join(
        waits_df,
        series_totals_df,
        [*PROVINCE_PROCEDURE_COLUMNS, "data_year"],
        "left_semi",
    )
    high_waits_df = lookup_join(
        join_all_filters(latest_waits_df), filter_totals_df, FILTER_COLUMNS, "inner"
    ).filter(_is_latest_high_wait())
    grouped_compliance = join_province_filters(
        compliance_assessments(star, year=years[1])
    ).groupBy("chosen_province")
    compliance_df = lookup_join(
        filter_totals_df.filter(isnotnull("chosen_procedure")),
        grouped_compliance.agg(_mean_compliance()),
        ["chosen_province"],
        "inner",
    )
    insight_dfs = _wait_insights(
        FILTER_COLUMNS,
        join_all_filters(fit_trends(waits_df)),
        high_waits_df,
        longest_first=False,
    )
    return with_filter_scope(
        _union_insights(
            FILTER_COLUMNS, [*insight_dfs, _compliance_insights(compliance_df)]
        )
    )


def generate_insights_by_province(waits_df: DataFrame) -> DataFrame:
    """Compute the insight metrics per province, using each province's own latest-year mean."""
    waits_df = _materialize_rule_inputs(waits_df)
    province_keys = ["province_name"]
    trend_counts_df = fit_trends(waits_df).groupBy(*province_keys).agg(*_trend_counts())
    first_high_wait = F.min(
        when(_is_high_wait(), struct("procedure_name", VALUE_COLUMN))
    )
    high_wait_stats_df = (
        lookup_join(
            waits_df, _latest_year_totals(waits_df, province_keys), province_keys
        )
        .filter("data_year = latest.data_year")
        .groupBy(*province_keys)
        .agg(
            F.max("data_year").alias("latest_year"),
            F.max(_latest_year_mean()).alias("latest_average"),
            count_if(_is_high_wait()).alias("high_wait_count"),
            first_high_wait["procedure_name"].alias("focus_procedure"),
            first_high_wait[VALUE_COLUMN].alias("focus_wait"),
        )
    )
    count_columns = ["increasing_series", "decreasing_series"]
    stats_df = lookup_join(high_wait_stats_df, trend_counts_df, province_keys).fillna(
        0, count_columns
    )
    return stats_df.select(*trend_counts_df.columns, *high_wait_stats_df.columns[1:])


def _materialize_rule_inputs(waits_df: DataFrame) -> DataFrame:
    """Materialize only the columns the rules need, to avoid rescanning the fact table."""
    return materialize(
        waits_df.select(*PROVINCE_PROCEDURE_COLUMNS, *SERIES_SORT_COLUMNS)
    )


def _latest_year_totals(waits_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a `latest` struct per group: its latest `data_year` and that year's `total` and `size`."""
    return _rollup_latest_year(
        waits_df.withColumns({"total": col(VALUE_COLUMN), "size": lit(1)}), keys
    )


def _rollup_latest_year(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        totals.groupBy(*keys, "data_year")
        .agg(
            F.sum("total").cast("decimal(22,2)").alias("total"),
            F.sum("size").alias("size"),
        )
        .groupBy(*keys)
        .agg(F.max(struct("data_year", "total", "size")).alias("latest"))
    )


def _latest_year_mean() -> Column:
    return expr("double(latest.total / latest.size)")


def _is_high_wait() -> Column:
    return (
        col(VALUE_COLUMN) * col("latest.size") > col("latest.total") * HIGH_WAIT_FACTOR
    )


def _is_latest_high_wait() -> Column:
    return expr("data_year = latest.data_year") & _is_high_wait()


def _filter_high_waits(waits_df: DataFrame) -> DataFrame:
    with_totals_df = waits_df.withColumn(
        "latest", _latest_year_totals(waits_df, []).scalar()
    )
    return with_totals_df.filter(_is_latest_high_wait())


def _recommendation_order(longest_first: bool) -> list[Column | str]:
    return (
        [desc(VALUE_COLUMN), *PROVINCE_PROCEDURE_COLUMNS]
        if longest_first
        else [*PROVINCE_PROCEDURE_COLUMNS, VALUE_COLUMN]
    )


def _mean_compliance() -> Column:
    return rounded_mean("benchmark_compliance").alias("figure")


def _trend_counts() -> list[Column]:
    category = col("trend_category")
    return [
        count_if(category.endswith("Increasing")).alias("increasing_series"),
        count_if(category.endswith("Decreasing")).alias("decreasing_series"),
    ]


def _union_insights(keys: Sequence[str], insight_dfs: list[DataFrame]) -> DataFrame:
    columns = dict.fromkeys(keys, "string") | INSIGHT_COLUMNS
    conformed_dfs = (
        schemas.conform_to_schema(schemas.add_missing_columns(df, columns), columns)
        for df in insight_dfs
    )
    return reduce(DataFrame.unionByName, conformed_dfs).fillna({"position": 1})


def _wait_insights(
    keys: Sequence[str],
    trends_df: DataFrame,
    high_waits_df: DataFrame,
    longest_first: bool,
) -> list[DataFrame]:
    return [
        _trend_insights(trends_df, keys),
        _high_wait_alert(high_waits_df, keys),
        _focus_recommendations(high_waits_df, keys, longest_first),
    ]


def _trend_insights(trends_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    rules_expr = """stack(2,
        'alert', 'increasing', increasing_series, 'finding', 'decreasing', decreasing_series
    ) AS (kind, rule, figure)"""
    return (
        trends_df.groupBy(*keys)
        .agg(*_trend_counts())
        .selectExpr(*keys, rules_expr)
        .filter("figure > 0")
        .withColumn(
            "message", format_string("Waits are %s in %d series.", "rule", "figure")
        )
    )


def _high_wait_alert(high_waits_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    message_template = (
        f"%d of the latest waits exceed {HIGH_WAIT_FACTOR} times their mean."
    )
    return (
        high_waits_df.groupBy(*keys)
        .count()
        .selectExpr(*keys, "'alert' AS kind", "'high_wait' AS rule", "count AS figure")
        .filter("figure > 0")
        .withColumn("message", format_string(message_template, "figure"))
    )


def _focus_recommendations(
    high_waits_df: DataFrame, keys: Sequence[str], longest_first: bool
) -> DataFrame:
    """Recommend the top N high waits per group. Spark limits each partition before the shuffle."""
    window = Window.partitionBy(*keys).orderBy(*_recommendation_order(longest_first))
    message_template = "In %s, look into %s first: its median wait is %s days."
    return (
        high_waits_df.withColumn("position", row_number().over(window))
        .filter(col("position") <= MAX_RECOMMENDATIONS)
        .selectExpr(
            "*",
            "'recommendation' AS kind",
            "'focus' AS rule",
            f"{VALUE_COLUMN} AS figure",
        )
        .withColumn(
            "message",
            format_string(message_template, *PROVINCE_PROCEDURE_COLUMNS, VALUE_COLUMN),
        )
    )


def _compliance_insights(mean_compliance_df: DataFrame) -> DataFrame:
    rules_expr = f"""stack(2,
        'alert', 'Mean benchmark compliance is %s%%, under the alert line of {COMPLIANCE_ALERT_THRESHOLD}%%.',
        'recommendation', 'Review capacity and scheduling to lift compliance from %s%%.'
    ) AS (kind, wording)"""
    return (
        mean_compliance_df.filter(col("figure") < COMPLIANCE_ALERT_THRESHOLD)
        .selectExpr("*", "'low_compliance' AS rule", rules_expr)
        .withColumn("message", printf("wording", "figure"))
    )
