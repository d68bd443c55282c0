"""Test models against NumPy least squares and holdout years, and sketches against exact values."""

from random import Random

import numpy as np
import pandas as pd
import pytest

from tests.building import (
    BIRCH,
    make_fact,
    make_records,
    make_fact_series,
    make_star,
    to_sorted_tuples,
)
from waitscope import Star
from waitscope.domain import P50, P90
from waitscope.models import forecast, mix_adjustment, risk
from waitscope.operators import sketches

PROVINCE_PROCEDURE_KEY = ("province_id", "procedure_id")


@pytest.fixture(scope="module")
def star(spark, medium_dir):
    return Star.from_parquet(spark, medium_dir)


def drop_last_year(star):
    return star.with_facts(star.facts.where("data_year < 2023").repartition(5))


def test_mix_adjustment_matches_least_squares_per_connected_component(spark):
    rng = Random(4)
    dense_pairs = [
        (p, q) for p in range(12) for q in range(5) if q == 0 or rng.random() < 0.6
    ]
    chain_pairs = [(p, p + step) for p in range(20, 50) for step in (0, 1)]
    components = [dense_pairs, chain_pairs, [(70, 70)], [(80, 80), (81, 80)]]
    waits = {pair: rng.randrange(1, 300) for pairs in components for pair in pairs}
    facts = [
        make_fact(wait, province_id=p, procedure_id=q) for (p, q), wait in waits.items()
    ]
    excluded_facts = [
        make_fact(0),
        make_fact(None),
        make_fact(500, 2010),
        make_fact(500, province_id=1000),
    ]
    provinces = make_records(
        "dim_provinces", *((p, str(p), "Same Name") for p in range(90))
    )
    fit = mix_adjustment.fit_mix_adjustment(
        make_star(spark, facts + excluded_facts, dim_provinces=provinces)
    )

    expected = {}
    for pairs in components:
        province_dummies, procedure_dummies = (
            pd.get_dummies(list(ids)) for ids in zip(*pairs, strict=True)
        )
        log_waits = np.log([waits[pair] for pair in pairs])
        effects = np.linalg.lstsq(
            np.hstack([province_dummies, procedure_dummies]), log_waits
        )[0][: province_dummies.shape[1]]
        effects -= np.average(effects, weights=province_dummies.sum())
        expected |= dict(zip(province_dummies.columns, np.exp(effects), strict=True))
    assert fit.converged and fit.passes <= 3
    indexes = dict(to_sorted_tuples(fit.indexes, "province_id", "wait_index"))
    assert indexes == pytest.approx(expected, rel=1e-9)


def test_wait_indexes_are_invariant_to_procedure_scaling(spark):
    def fit_indexes(scale):
        waits = {(1, 1): 10, (1, 2): 30 * scale, (2, 1): 20, (3, 2): 15 * scale}
        facts = [
            make_fact(wait, province_id=p, procedure_id=q)
            for (p, q), wait in waits.items()
        ]
        return to_sorted_tuples(
            mix_adjustment.fit_mix_adjustment(make_star(spark, facts)).indexes
        )

    unscaled, scaled = fit_indexes(1), fit_indexes(7)
    assert [row[:3] for row in unscaled] == [(1, 2, 20), (2, 1, 20), (3, 1, 15)]
    assert (
        [row[3] for row in unscaled]
        == pytest.approx([1, 2, 0.5])
        == [row[3] for row in scaled]
    )


def test_forecast_beats_naive_baseline_without_target_leakage(star):
    forecasts_df = forecast.forecast_waits(star)
    accuracy = forecast.forecast_accuracy(forecasts_df).first()
    assert (
        accuracy.tested_series >= 500
        and accuracy.model_error < 0.95 * accuracy.baseline_error
    )
    without_holdout_df = forecast.forecast_waits(drop_last_year(star))
    assert to_sorted_tuples(
        without_holdout_df, *PROVINCE_PROCEDURE_KEY, "predicted_wait"
    ) == to_sorted_tuples(forecasts_df, *PROVINCE_PROCEDURE_KEY, "predicted_wait")


@pytest.mark.parametrize("growth", [0.8, 1.25])
def test_forecast_learns_growth_rate_from_ten_training_examples(spark, growth):
    facts = make_fact_series([round(100 * growth**year, 2) for year in range(11)], 2012)
    [row] = forecast.forecast_waits(make_star(spark, facts)).collect()
    assert row.predicted_wait == pytest.approx(row.last_wait * growth, rel=0.01)


@pytest.mark.parametrize("waits", [[10, 20], [5, 5, 5], [0, 0]])
def test_forecast_fits_degenerate_histories(spark, waits):
    [row] = forecast.forecast_waits(
        make_star(spark, make_fact_series(waits, 2023 - len(waits)))
    ).collect()
    assert 1 + row.predicted_wait == pytest.approx(
        (1 + waits[-1]) ** 2 / (1 + waits[-2]), rel=1e-5
    )


def test_forecast_falls_back_to_last_wait_without_training_examples(spark, caplog):
    facts = [
        make_fact(10, 2022),
        make_fact(20, 2022),
        make_fact(99, 2023),
        make_fact(-3, 2022, province_id=BIRCH),
    ]
    rows = to_sorted_tuples(forecast.forecast_waits(make_star(spark, facts)))
    assert rows == [(1, 1, 15, 99, pytest.approx(15)), (2, 1, -3, None, 0)]
    assert "No series has two years in a row" in caplog.text


def test_risk_model_beats_baseline_without_target_leakage(star):
    risks_df = risk.predict_compliance_risk(star)
    accuracy = risk.risk_accuracy(risks_df).first()
    assert (
        accuracy.tested_series >= 500
        and accuracy.model_error < 0.8 * accuracy.baseline_error
    )
    without_holdout_df = risk.predict_compliance_risk(drop_last_year(star))
    assert to_sorted_tuples(
        without_holdout_df, *PROVINCE_PROCEDURE_KEY, "risk"
    ) == to_sorted_tuples(risks_df, *PROVINCE_PROCEDURE_KEY, "risk")


@pytest.mark.parametrize(
    ("first", "second", "at_risk"),
    [([90] * 6, [60] * 6, [False, True]), ([60, 90] * 3, [90, 60] * 3, [True, False])],
)
def test_risk_model_learns_pattern_from_ten_training_examples(
    spark, first, second, at_risk
):
    facts = make_fact_series(first, 2017, metric="BENCH")
    facts += make_fact_series(second, 2017, metric="BENCH", province_id=BIRCH)
    rows = to_sorted_tuples(risk.predict_compliance_risk(make_star(spark, facts)))
    assert [row[-1] for row in rows] == pytest.approx(
        list(map(float, at_risk)), abs=0.1
    )


def test_risk_falls_back_to_smoothed_base_rate_with_single_class(spark, caplog):
    facts = make_fact_series([90, 80, 74.99], 2021, metric="BENCH")
    facts.append(make_fact(75, 2022, "BENCH", province_id=BIRCH))
    rows = to_sorted_tuples(risk.predict_compliance_risk(make_star(spark, facts)))
    assert rows == [
        (1, 1, 80, True, pytest.approx(1 / 3)),
        (2, 1, 75, None, pytest.approx(1 / 3)),
    ]
    assert "1 examples above the line, 0 below" in caplog.text


def test_predictions_stay_in_range_on_dirty_data(spark, odd_dir):
    star = Star.from_parquet(spark, odd_dir)
    waits = forecast.forecast_waits(star).toPandas().predicted_wait
    risks = risk.predict_compliance_risk(star).toPandas().risk
    assert len(waits) and np.isfinite(waits).all() and (waits >= 0).all()
    assert len(risks) and risks.between(0, 1).all()


def expand_by_period(facts_pdf):
    return pd.concat(
        [
            facts_pdf.assign(period=facts_pdf.data_year.astype(str)),
            facts_pdf.assign(period="all"),
        ]
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_approximate_quantiles_are_within_one_percent_rank_error(
    spark, request, tables
):
    star = Star.from_parquet(spark, request.getfixturevalue(tables))
    groups = expand_by_period(star.named(P50, P90).toPandas()).groupby(
        ["procedure_name", "metric_name", "period"]
    )
    rows = sketches.approx_wait_quantiles(star).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        waits = groups.get_group(row[:3]).indicator_result
        assert (row.record_count, row.min_wait, row.max_wait) == (
            len(waits),
            waits.min(),
            waits.max(),
        )
        for name, probability in sketches.QUANTILES.items():
            assert (waits.astype(float) < row[name]).sum() <= (
                probability + 0.01
            ) * len(waits) + 1
            assert (waits.astype(float) <= row[name]).sum() >= (
                probability - 0.01
            ) * len(waits) - 1


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_approximate_counts_are_within_five_percent(spark, request, tables):
    star = Star.from_parquet(spark, request.getfixturevalue(tables))
    groups = expand_by_period(star.measurements().toPandas()).groupby(
        ["metric_name", "period"]
    )
    rows = sketches.approx_coverage(star).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        facts_pdf = groups.get_group(row[:2])
        exact_counts = (
            facts_pdf.province_id.nunique(),
            len(facts_pdf.drop_duplicates([*PROVINCE_PROCEDURE_KEY, "region_name"])),
        )
        assert row.records_with_data == len(facts_pdf)
        assert (row.approx_provinces, row.approx_series) == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )
