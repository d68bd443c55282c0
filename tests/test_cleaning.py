"""Tests for staged data cleaning, dimension key mapping and constraint validation."""

import pytest

from tests.building import (
    ALDER,
    BIRCH,
    CEDAR,
    DIMENSIONS,
    BASE_TIMESTAMP,
    make_df,
    make_sheet_row,
    make_records,
    make_staged_rows,
    make_star,
    to_sorted_tuples,
)
from tests.comparing import assert_same_rows
from waitscope.operators import cleaning, constraints, delivery_checks, mapping
from waitscope.queries import inputs
from waitscope.schemas import MissingColumnsError
from waitscope.sources.staged import CSV_OPTIONS, read_staged_rows


def make_sheet_rows_df(spark, *sheet_rows):
    return make_df(spark, "sheet_rows", make_staged_rows("a.xlsx", *sheet_rows))


def test_year_range_is_checked_before_truncation(spark):
    years = [
        "2007",
        "2007.9",
        "2008",
        "2020.5",
        "2023.0",
        "2023.5",
        "2024",
        "2019FY",
        None,
    ]
    clean_df = cleaning.standardize(
        make_sheet_rows_df(spark, *(make_sheet_row(data_year=year) for year in years))
    )
    assert to_sorted_tuples(clean_df, "data_year") == [(2008,), (2020,), (2023,)]


def test_standardize_adds_load_id_per_file_and_given_timestamp(spark):
    staged_df = make_df(
        spark,
        "sheet_rows",
        make_staged_rows("a", make_sheet_row(), make_sheet_row())
        + make_staged_rows("b", make_sheet_row()),
    )
    first_a, second_a, first_b = to_sorted_tuples(
        cleaning.standardize(staged_df, processed_at=BASE_TIMESTAMP),
        "source_file",
        "load_id",
        "processed_at",
    )
    assert first_a == second_a and first_a[1] != first_b[1]
    assert first_a[2] == first_b[2] == BASE_TIMESTAMP


def test_default_replaces_unparseable_but_not_missing_results(spark):
    typed_df = cleaning.coerce_types(
        make_sheet_rows_df(
            spark, make_sheet_row("12d"), make_sheet_row("N/A"), make_sheet_row("3")
        ),
        default=-1,
    )
    assert to_sorted_tuples(typed_df, "source_row", "result_or_default") == [
        (4, -1),
        (5, None),
        (6, 3),
    ]


def test_column_name_normalization_is_idempotent(spark):
    normalized_df = cleaning.normalize_columns(
        spark.sql("SELECT 1 AS ` Province/Territory`, 2 AS `Data  Year `")
    )
    assert (
        normalized_df.columns
        == cleaning.normalize_columns(normalized_df).columns
        == [
            "province/territory",
            "data__year",
        ]
    )


def test_profiling_raises_only_for_missing_name_or_year_column(spark):
    staged_df = make_sheet_rows_df(spark, make_sheet_row())
    assert (
        delivery_checks.profile_typed_content(
            staged_df.drop("indicator_result", "region")
        ).count()
        == 1
    )
    with pytest.raises(MissingColumnsError, match="data_year"):
        delivery_checks.profile_typed_content(staged_df.drop("data_year"))


def test_missing_column_is_reported_as_empty(spark):
    report_df = delivery_checks.column_completeness(
        make_sheet_rows_df(spark, make_sheet_row()).drop("metric")
    )
    assert to_sorted_tuples(
        report_df.filter("is_empty"), "column_name", "file_is_valid"
    ) == [
        ("metric", False),
        ("region", False),
    ]


def test_staged_rows_round_trip_through_csv_with_reordered_columns(
    spark, odd_dir, tmp_path
):
    original_df = inputs.read_staged_input(spark, odd_dir)
    original_df.select(*reversed(original_df.columns)).write.options(**CSV_OPTIONS).csv(
        str(tmp_path / "rows")
    )
    csv_df = read_staged_rows(spark, str(tmp_path / "rows"), "csv")
    assert_same_rows(
        cleaning.nullify_missing_values(csv_df),
        cleaning.nullify_missing_values(original_df),
    )


def test_read_staged_rows_raises_for_missing_required_column(spark, tmp_path):
    make_sheet_rows_df(spark, make_sheet_row()).drop("metric").write.parquet(
        str(tmp_path / "rows")
    )
    with pytest.raises(MissingColumnsError, match="metric"):
        read_staged_rows(spark, str(tmp_path / "rows"))


def test_key_mapping_is_strict_and_province_resolution_is_lenient(spark):
    names = [" Alder", "alder", "New", "new c_dar", "Elm", " "]
    clean_df = cleaning.standardize(
        make_sheet_rows_df(
            spark, *(make_sheet_row(province_territory=name) for name in names)
        )
    )
    accepted_df, rejected_df = mapping.split_rejected(
        mapping.map_dimension_keys(make_star(spark), clean_df)
    )
    assert to_sorted_tuples(accepted_df, "source_row", "province_id") == [(4, ALDER)]
    assert (
        to_sorted_tuples(rejected_df, "reject_reason")
        == [(mapping.UNMAPPED_REASON,)] * 5
    )

    resolved_df = mapping.resolve_province(make_star(spark), clean_df)
    assert [
        row[1:]
        for row in to_sorted_tuples(
            resolved_df, "source_row", "province_id", "match_kind"
        )
    ] == [
        (ALDER, "exact"),
        (ALDER, "exact"),
        (BIRCH, "partial"),
        (CEDAR, "partial"),
        (None, "none"),
        (None, "none"),
    ]


def test_detects_duplicate_keys_and_null_names(spark):
    constraints.require_valid_dimensions(make_star(spark))
    extra_provinces = make_records(
        "dim_provinces", (ALDER, "🙂🙂🙂", "Alder"), (50, "BI", None)
    )
    extra_provinces += make_records("dim_provinces", (51, "BI  ", ""), (52, "bi", ""))
    star = make_star(spark, dim_provinces=DIMENSIONS["dim_provinces"] + extra_provinces)
    assert to_sorted_tuples(constraints.find_dimension_violations(star)) == [
        ("dim_provinces", ALDER, "province_id", "unique", "1", None),
        ("dim_provinces", ALDER, "province_id", "unique", "1", None),
        ("dim_provinces", 2, "province_code", "unique", "BI", None),
        ("dim_provinces", 50, "province_code", "unique", "BI", None),
        ("dim_provinces", 50, "province_name", "not_null", None, None),
        ("dim_provinces", 51, "province_code", "too_long", "BI  ", 3),
    ]
    with pytest.raises(constraints.ConstraintError, match="dim_provinces"):
        constraints.require_valid_dimensions(star)
