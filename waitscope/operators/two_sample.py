"""Two-sample tests comparing provinces' median waits, batched over a table of requests.

A request has `request_id`, `province1`, `province2`, `procedure_name` and `data_years`. Fact rows
are never joined directly to requests. They are pre-aggregated to yearly sums or value counts,
and each distinct sample is built once however many requests reference it. Sample data grows with
the number of requests, so it is never broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    format_string,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    md5,
    sqrt,
    to_json,
    try_divide,
    when,
)

from waitscope.domain import (
    COVERED_YEARS,
    P50,
    PROVINCE_PROCEDURE_COLUMNS,
    SIGNIFICANCE_LEVEL,
    VALUE_COLUMN,
)
from waitscope.functions import labels
from waitscope.functions.distributions import (
    EXACT_RANK_TEST_SIZE,
    exact_rank_p_value,
    normal_p_value,
    student_p_value,
)
from waitscope.functions.exact import cross_difference, exact_divide
from waitscope.functions.text import contains, format_fixed_point
from waitscope.plans import histograms
from waitscope.plans.joins import (
    cross_join_catalog,
    lookup_join,
    shuffle_lookup_join,
    tiled_join,
)
from waitscope.plans.matching import match_by_substring
from waitscope.plans.resources import materialize
from waitscope.sources.star import Star

SIDES = (1, 2)
MOMENTS = ("size", "total", "squares")
_NAMES = ("province1", "province2")
_SAMPLES = ("sample1", "sample2")
_TEST_RESULTS = ("cohens_d", "t_statistic", "p_value", "is_significant", "effect_size")


def significance_test(star: Star, requests: DataFrame) -> DataFrame:
    """Run Student's t-test for each request, matching names by substring.

    A sample pools all matching provinces and procedures within the requested years. Requests
    with an empty sample are omitted from the result.
    """
    request_sides = requests.selectExpr(
        "request_id",
        *_NAMES,
        "stack(2, 1, lower(province1), 2, lower(province2)) AS (side, province_search)",
        "procedure_name AS procedure_search",
        "data_years",
    )
    request_sides = cross_join_catalog(
        request_sides, star.procedures.select("procedure_id", "procedure_name")
    )
    request_sides = materialize(
        request_sides.filter(contains("procedure_name", col("procedure_search")))
    )
    pool_keys = ["province_search", "procedure_id"]
    provinces = star.provinces.filter(~star.is_national()).select(
        "province_id", "province_name"
    )
    matched_series = lookup_join(
        match_by_substring(
            request_sides, "province_search", provinces, "province_name"
        ),
        request_sides.select(*pool_keys).distinct(),
        ["province_search"],
        "inner",
    )
    series_keys = ["province_id", "procedure_id"]
    yearly_moments = _compute_moments(
        star.measurements(P50, years=COVERED_YEARS), *series_keys, "data_year"
    )
    pooled_moments = (
        lookup_join(matched_series, yearly_moments, series_keys, "inner")
        .groupBy(*pool_keys, "data_year")
        .agg(*(F.sum(moment).alias(moment) for moment in MOMENTS))
    )
    per_side_aggs = [
        expr(f"sum({moment}) FILTER (WHERE side = {side}) AS {moment}{side}")
        for side in SIDES
        for moment in MOMENTS
    ]
    pairs = (
        lookup_join(request_sides, pooled_moments, pool_keys, "inner")
        .filter("array_contains(data_years, data_year)")
        .groupBy("request_id", *_NAMES)
        .agg(*per_side_aggs)
        .filter("size1 > 0 AND size2 > 0")
    )
    cohens_d = col("cohens_d")
    p_value_text = format_fixed_point(col("p_value"), 3)
    interpretation = _interpretation(
        format_string(
            "p = %s, d = %s, a %s effect",
            p_value_text,
            format_fixed_point(cohens_d, 2),
            labels.effect_magnitude(cohens_d),
        ),
        format_string("p = %s", p_value_text),
    )
    return _with_t_test(pairs).select(
        "request_id",
        *_alias_both_sides("size", "sample_size"),
        *_alias_both_sides("mean", "mean_wait"),
        "mean_difference",
        *_TEST_RESULTS,
        interpretation,
    )


def compare_provinces(star: Star, requests: DataFrame) -> DataFrame:
    """Compute descriptive statistics and Student's t-test per request, matching names exactly.

    A null or empty list of years means all years. Requests with an empty sample are omitted.
    """
    sample_stats = _summarize_samples(_sample_value_counts(star, requests))
    t_tests = _with_t_test(
        _join_sample_stats(_with_sample_keys(requests), sample_stats)
    )
    return t_tests.select(
        "request_id",
        *_descriptive_stat_columns(),
        *_TEST_RESULTS,
        _short_interpretation(),
    )


def mann_whitney(star: Star, requests: DataFrame) -> DataFrame:
    """Run the two-sided Mann-Whitney U test on the same samples as `compare_provinces`.

    The p-value is exact if there are no ties and one sample is small. Otherwise it uses the
    normal approximation with tie and continuity corrections. `method` records which was used.
    """
    keyed_requests = _with_sample_keys(requests).select("request_id", *_SAMPLES)
    u_tests = _mann_whitney_tests(keyed_requests, _sample_value_counts(star, requests))
    results = shuffle_lookup_join(keyed_requests, u_tests, _SAMPLES, "inner").drop(
        *_SAMPLES
    )
    return results.withColumn("is_significant", col("p_value") < SIGNIFICANCE_LEVEL)


def comparison_answers(star: Star, requests: DataFrame) -> DataFrame:
    """Return the `compare_provinces` and `mann_whitney` statistics, building the samples once.

    Every request gets a row. If either sample is empty, `status` is 'insufficient_data' and all
    statistics except the two sample sizes are null.
    """
    keyed_requests = _with_sample_keys(requests)
    counts = _sample_value_counts(star, requests)
    u_tests = _mann_whitney_tests(keyed_requests, counts).selectExpr(
        *_SAMPLES, "u_statistic", "p_value AS u_p_value"
    )
    requests_with_u_tests = shuffle_lookup_join(keyed_requests, u_tests, _SAMPLES)
    requests_with_stats = _join_sample_stats(
        requests_with_u_tests, _summarize_samples(counts), "left"
    )
    has_both_samples = expr("size1 IS NOT NULL AND size2 IS NOT NULL")
    columns_to_mask = [
        f"{stat}{side}" for stat in ("mean", "median", "deviation") for side in SIDES
    ]
    return (
        _with_t_test(requests_with_stats)
        .withColumns(
            {name: when(has_both_samples, col(name)) for name in columns_to_mask}
        )
        .select(
            "request_id",
            *_NAMES,
            "procedure_name",
            labels.answer_status(has_both_samples).alias("status"),
            *_descriptive_stat_columns(),
            "cohens_d",
            "effect_size",
            "t_statistic",
            col("p_value").alias("t_p_value"),
            col("is_significant").alias("t_significant"),
            "u_statistic",
            "u_p_value",
            (col("u_p_value") < SIGNIFICANCE_LEVEL).alias("u_significant"),
            when(has_both_samples, _short_interpretation()).alias("interpretation"),
        )
        .fillna(0, ["sample_size1", "sample_size2"])
    )


def peer_effect_vs_region(star: Star) -> DataFrame:
    """Compute Cohen's d between each province and the rest of its region, per procedure.

    Peer moments are the region's totals minus the province's own, which avoids a pairwise join.
    """
    peer_keys = ["procedure_id", "region"]
    province_moments = _compute_moments(
        star.measurements(P50), "province_id", "procedure_id"
    )
    moments_with_region = star.join_provinces(province_moments).filter(
        isnotnull("region")
    )
    samples = materialize(
        moments_with_region.select(*peer_keys, "province_id", *MOMENTS)
    )
    region_moments = samples.groupBy(*peer_keys).agg(
        expr("count(*) - 1 AS peer_provinces"),
        expr("sum(size) AS size"),
        expr("CAST(sum(total) AS decimal(22,2)) AS total"),
        expr("CAST(sum(squares) AS decimal(32,4)) AS squares"),
    )
    pairs = (
        lookup_join(
            _add_column_suffix(samples, 1, [*MOMENTS]),
            region_moments,
            peer_keys,
            "inner",
        )
        .withColumns(
            {f"{moment}2": expr(f"{moment} - {moment}1") for moment in MOMENTS}
        )
        .filter("size1 > 1 AND size2 > 1")
    )
    return _with_effect_size(pairs).select(
        "province_id",
        *peer_keys,
        "peer_provinces",
        *_alias_both_sides("size", "n"),
        "mean_difference",
        "cohens_d",
        "effect_size",
    )


def peer_effect_sizes(star: Star) -> DataFrame:
    """Compute Cohen's d for every pair of provinces in a region, per procedure.

    The output is quadratic in the number of provinces per region. The self-join uses one
    aggregated row per province, and large regions are split across tasks.
    """
    peer_keys = ["procedure_id", "region"]
    province_moments = _compute_moments(
        star.measurements(P50), "province_id", "procedure_id"
    ).filter("size > 1")
    moments_with_region = star.join_provinces(province_moments).filter(
        isnotnull("region")
    )
    samples = materialize(
        moments_with_region.select(*peer_keys, "province_id", *MOMENTS)
    )
    left, right = (
        _add_column_suffix(samples, side, ["province_id", *MOMENTS]) for side in SIDES
    )
    pairs = tiled_join(left, right, peer_keys).filter("province_id1 < province_id2")
    return _with_effect_size(pairs).select(
        "procedure_id",
        "province_id1",
        "province_id2",
        "region",
        *_alias_both_sides("size", "n"),
        "mean_difference",
        "cohens_d",
        "effect_size",
    )


def _compute_moments(facts: DataFrame, *keys: str) -> DataFrame:
    return facts.groupBy(*keys).agg(
        count("*").alias("size"),
        F.sum(VALUE_COLUMN).alias("total"),
        expr(f"sum({VALUE_COLUMN} * {VALUE_COLUMN}) AS squares"),
    )


def _with_effect_size(pairs: DataFrame) -> DataFrame:
    """Add means, sample standard deviations and Cohen's d, given the moments of two samples.

    `scatter` is a sample's sum of squared deviations. d is null if either sample has only one
    value or if both have zero variance.
    """
    stat_columns = {}
    for side in SIDES:
        size, total, squares = (f"{moment}{side}" for moment in MOMENTS)
        sum_squared_deviations = cross_difference(size, squares, total, total) / col(
            size
        )
        stat_columns[f"mean{side}"] = exact_divide(col(total), col(size))
        stat_columns[f"scatter{side}"] = sum_squared_deviations
        stat_columns[f"deviation{side}"] = sqrt(
            try_divide(sum_squared_deviations, col(size) - 1)
        )
    scaled_mean_difference = cross_difference("total1", "size2", "total2", "size1")
    stat_columns["mean_difference"] = scaled_mean_difference / expr(
        "double(size1) * size2"
    )
    cohens_d = """CASE WHEN size1 > 1 AND size2 > 1 AND scatter1 + scatter2 > 0
        THEN mean_difference / sqrt((scatter1 + scatter2) / (size1 + size2 - 2)) END"""
    return (
        pairs.withColumns(stat_columns)
        .withColumn("cohens_d", expr(cohens_d))
        .withColumn("effect_size", labels.effect_size(col("cohens_d")))
    )


def _with_t_test(pairs: DataFrame) -> DataFrame:
    """Add the effect size and Student's equal-variance t-test, given the moments of two samples."""
    return (
        _with_effect_size(pairs)
        .withColumn("t_statistic", expr("cohens_d / sqrt(1 / size1 + 1 / size2)"))
        .withColumn(
            "p_value", student_p_value(col("t_statistic"), expr("size1 + size2 - 2"))
        )
        .withColumn("is_significant", col("p_value") < SIGNIFICANCE_LEVEL)
    )


def _interpretation(
    significant_details: Column, not_significant_details: Column
) -> Column:
    """Build a sentence describing a t-test result, with the given details in parentheses."""
    is_significant = col("is_significant")
    direction = when(col("cohens_d") > 0, "longer").otherwise("shorter")
    significant_message = format_string(
        "Waits in %1$s are significantly %3$s than in %2$s (%4$s).",
        *_NAMES,
        direction,
        significant_details,
    )
    not_significant_message = format_string(
        "The difference between %s and %s is not significant (%s).",
        *_NAMES,
        not_significant_details,
    )
    untestable_message = format_string(
        "The samples of %s and %s are too small or too uniform to be significant.",
        *_NAMES,
    )
    message = (
        when(is_significant, significant_message)
        .when(~is_significant, not_significant_message)
        .otherwise(untestable_message)
    )
    return message.alias("interpretation")


def _short_interpretation() -> Column:
    return _interpretation(
        format_string("a %s effect", lower("effect_size")),
        lit(f"at the {SIGNIFICANCE_LEVEL:.0%} level"),
    )


def _descriptive_stat_columns() -> list[Column]:
    return [
        *_alias_both_sides("size", "sample_size"),
        *_alias_both_sides("mean", "mean_wait"),
        *_alias_both_sides("median", "median_wait"),
        *_alias_both_sides("deviation", "std"),
    ]


def _sample_selection(side: int) -> Column:
    """Build a struct of the province, procedure and years selected by one side of a request.

    Years are deduplicated and sorted so that equal sets compare equal. Null means all years.
    """
    years = "IF(size(data_years) > 0, sort_array(array_distinct(array_compact(data_years))), NULL)"
    return expr(
        f"struct(province{side} AS province_name, procedure_name, {years} AS years)"
    )


def _sample_key(selection: Column) -> Column:
    """Hash a selection into a key that is far cheaper to shuffle, sort and compare."""
    return md5(to_json(selection))


def _with_sample_keys(requests: DataFrame) -> DataFrame:
    keys = (
        _sample_key(_sample_selection(side)).alias(f"sample{side}") for side in SIDES
    )
    return requests.select("request_id", *_NAMES, "procedure_name", *keys)


def _sample_value_counts(star: Star, requests: DataFrame) -> DataFrame:
    """Compute value counts for every non-empty sample referenced by a request.

    Waits are counted per year, across all years (under a null year), or both, depending on the
    requests for their province and procedure. Each sample then joins only to the counts it needs,
    and having the year in the join key spreads it across tasks.
    """
    keys = [*PROVINCE_PROCEDURE_COLUMNS, "year"]
    selections = requests.select(
        explode(array(*map(_sample_selection, SIDES))).alias("selection")
    )
    sample_years = (
        selections.distinct()
        .select(_sample_key(col("selection")).alias("sample"), "selection.*")
        .selectExpr(
            "sample",
            *PROVINCE_PROCEDURE_COLUMNS,
            "explode(coalesce(years, array(NULL))) AS year",
        )
    )
    required_grains = selections.select("selection.*").select(
        *PROVINCE_PROCEDURE_COLUMNS, isnotnull("years").alias("by_year")
    )
    waits = shuffle_lookup_join(
        star.named(P50, national=True),
        required_grains.distinct(),
        PROVINCE_PROCEDURE_COLUMNS,
        "inner",
    )
    waits_with_year = waits.withColumn("year", expr("IF(by_year, data_year, NULL)"))
    return materialize(
        shuffle_lookup_join(
            sample_years,
            histograms.value_counts(waits_with_year, keys, VALUE_COLUMN),
            keys,
            "inner",
        )
        .groupBy("sample", VALUE_COLUMN)
        .agg(F.sum("frequency").alias("frequency"))
    )


def _summarize_samples(counts: DataFrame) -> DataFrame:
    """Compute the moments and median of each sample."""
    return (
        histograms.with_cumulative_counts(counts, ["sample"], VALUE_COLUMN)
        .groupBy("sample")
        .agg(
            *histograms.moments(VALUE_COLUMN),
            histograms.median(VALUE_COLUMN).alias("median"),
        )
    )


def _mann_whitney_tests(keyed_requests: DataFrame, counts: DataFrame) -> DataFrame:
    """Run the Mann-Whitney U test on each distinct pair of non-empty samples."""
    is_exact = expr(f"ties = 0 AND least(n1, n2) <= {EXACT_RANK_TEST_SIZE}")
    u_stddev = (
        "sqrt(pairs / 12 * (n1 + n2 + 1 - ties / (double(n1 + n2) * (n1 + n2 - 1))))"
    )
    z_numerator = "abs(u_statistic - pairs / 2) - 0.5"
    min_u = when(is_exact, expr("least(u_statistic, pairs - u_statistic)"))
    p_value = coalesce(
        exact_rank_p_value(least("n1", "n2"), greatest("n1", "n2"), min_u),
        "approximate_p",
    )
    return (
        _rank_sums(keyed_requests.select(*_SAMPLES).distinct(), counts)
        .withColumn(
            "z",
            expr(f"IF({z_numerator} > 0, try_divide({z_numerator}, {u_stddev}), 0)"),
        )
        .withColumn("approximate_p", normal_p_value(col("z")))
        .select(
            *_SAMPLES,
            "n1",
            "n2",
            "u_statistic",
            when(is_exact, "exact").otherwise("asymptotic").alias("method"),
            p_value.alias("p_value"),
        )
    )


def _rank_sums(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute `n1`, `n2`, their product `pairs`, `u_statistic` and `ties` for each sample pair.

    `ties` is the sum of the tie correction terms. Each value of the smaller sample is looked up in
    the cumulative counts of the larger one, so a large sample is read once, not once per request.
    """
    sample_stats = counts.groupBy("sample").agg(
        F.sum("frequency").alias("n"),
        F.sum(_tie_correction_term(col("frequency"))).alias("ties"),
    )
    size_ordered_pairs = _join_sample_stats(pairs, sample_stats).selectExpr(
        "sample1",
        "sample2",
        "n1",
        "n2",
        "IF(n1 <= n2, sample1, sample2) AS smaller",
        "IF(n1 <= n2, sample2, sample1) AS sample",
        "IF(n1 <= n2, ties2, ties1) AS own_ties",
    )
    smaller_counts = counts.selectExpr(
        "sample AS smaller", VALUE_COLUMN, "frequency AS weight"
    )
    probes = shuffle_lookup_join(
        size_ordered_pairs, smaller_counts, ["smaller"], "inner"
    )
    probes = materialize(probes.drop("smaller"))
    zero_filled_counts = (
        counts.unionByName(probes.selectExpr("sample", VALUE_COLUMN, "0L AS frequency"))
        .groupBy("sample", VALUE_COLUMN)
        .agg(F.sum("frequency").alias("frequency"))
    )
    tie_correction_delta = _tie_correction_term(
        expr("weight + frequency")
    ) - _tie_correction_term(col("frequency"))
    return (
        shuffle_lookup_join(
            probes,
            histograms.with_cumulative_counts(
                zero_filled_counts, ["sample"], VALUE_COLUMN
            ),
            ["sample", VALUE_COLUMN],
        )
        .groupBy("sample1", "sample2", "n1", "n2")
        .agg(
            expr("sum(weight * (below + frequency / 2)) AS smaller_wins"),
            (F.max("own_ties") + F.sum(tie_correction_delta)).alias("ties"),
        )
        .withColumn("pairs", expr("double(n1) * n2"))
        .withColumn(
            "u_statistic", expr("IF(n1 <= n2, smaller_wins, pairs - smaller_wins)")
        )
    )


def _tie_correction_term(size: Column) -> Column:
    return F.pow(size, 3) - size


def _join_sample_stats(
    pairs: DataFrame, sample_stats: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the statistics of both samples to `pairs`, suffixing the columns with 1 and 2."""
    for side in SIDES:
        side_stats = _add_column_suffix(sample_stats, side, sample_stats.columns)
        pairs = shuffle_lookup_join(pairs, side_stats, [f"sample{side}"], how)
    return pairs


def _add_column_suffix(df: DataFrame, side: int, columns: list[str]) -> DataFrame:
    return df.withColumnsRenamed({column: f"{column}{side}" for column in columns})


def _alias_both_sides(column: str, name: str) -> list[Column]:
    return [col(f"{column}{side}").alias(f"{name}{side}") for side in SIDES]
