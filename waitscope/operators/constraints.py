"""Fact and dimension constraints, validated at load time because Parquet does not enforce them."""

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    expr,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    struct,
    when,
)

from waitscope.domain import VALUE_COLUMN
from waitscope.operators.mapping import DIMENSION_IDS
from waitscope.plans.joins import broadcast_catalog, labelled_union, lookup_join
from waitscope.sources.star import Star

VALID_YEAR_RANGE = (2000, 2030)
RESULT_LIMIT = 100_000_000
QUALITY_FLAGS = ("good", "fair", "poor", "n/a")
MAX_REGION_LENGTH = 100

# Results are validated at their stored precision: two decimals, rounded half away from zero.
_ROUNDING_MARGIN = Decimal("0.005")

NOT_NULL = "not_null"
UNIQUE = "unique"
TOO_LONG = "too_long"

# Non-nullable columns of each dimension. The first two (id and code) must also be unique.
REQUIRED_COLUMNS = {
    "dim_provinces": ("province_id", "province_code", "province_name"),
    "dim_procedures": (
        "procedure_id",
        "procedure_code",
        "procedure_name",
        "procedure_category",
    ),
    "dim_metrics": ("metric_id", "metric_code", "metric_name", "metric_type"),
    "dim_reporting_levels": ("level_id", "level_code", "level_name"),
}

# Maximum lengths of the dimensions' string columns, in code points.
MAX_COLUMN_LENGTHS = {
    "province_code": 3,
    "province_name": 100,
    "region": 50,
    "procedure_code": 20,
    "procedure_name": 100,
    "procedure_category": 50,
    "metric_code": 20,
    "metric_name": 100,
    "metric_type": 20,
    "unit_of_measurement": 50,
    "level_code": 20,
    "level_name": 50,
}


class ConstraintError(ValueError):
    """Raised when a table violates a constraint that downstream steps rely on."""


class Rule(NamedTuple):
    """A constraint on one column. A row passes unless `is_broken` is true."""

    column: str
    name: str
    is_broken: Column


def build_value_rules() -> list[Rule]:
    """Build the fact validation rules that need no dimension lookup."""
    year = col("data_year")
    result = col(VALUE_COLUMN)
    flag = col("data_quality_flag")
    return [
        Rule("data_year", "not_null", year.isNull()),
        Rule("data_year", "year_range", ~year.between(*VALID_YEAR_RANGE)),
        Rule(VALUE_COLUMN, "negative", result <= -_ROUNDING_MARGIN),
        Rule(VALUE_COLUMN, "too_large", result >= RESULT_LIMIT - _ROUNDING_MARGIN),
        Rule("data_quality_flag", "allowed_values", ~flag.isin(*QUALITY_FLAGS)),
        Rule("region_name", "too_long", length("region_name") > MAX_REGION_LENGTH),
    ]


def build_foreign_key_rules() -> list[Rule]:
    """Build not-null and foreign key rules to apply to the output of `with_known_keys`."""
    rules = []
    for key in DIMENSION_IDS:
        rules.append(Rule(key, "not_null", isnull(key)))
        rules.append(
            Rule(key, "foreign_key", expr(f"{key} IS NOT NULL AND known_{key} IS NULL"))
        )
    return rules


def with_known_keys(star: Star, facts: DataFrame) -> DataFrame:
    """Add a `known_<id>` flag for each foreign key, null if its dimension has no match."""
    dimension_keys = (
        star.provinces.select("province_id"),
        broadcast_catalog(star.procedures).select("procedure_id"),
        broadcast_catalog(star.metrics).select("metric_id"),
        broadcast_catalog(star.levels).select("level_id"),
    )
    for key, ids in zip(DIMENSION_IDS, dimension_keys, strict=True):
        facts = lookup_join(
            facts, ids.toDF(key).withColumn(f"known_{key}", lit(True)), [key]
        )
    return facts


def describe_violations(rules: Sequence[Rule]) -> Column:
    """Return a string listing the rules a row violates, or null if the row is valid."""
    messages = (when(rule.is_broken, f"{rule.column}: {rule.name}") for rule in rules)
    return nullif(concat_ws("; ", *messages), lit(""))


def with_violations(star: Star, facts: DataFrame) -> DataFrame:
    """Add a `breaches` column listing every fact rule the row violates."""
    violations = describe_violations(
        build_foreign_key_rules() + build_value_rules()
    ).alias("breaches")
    return with_known_keys(star, facts).select(*facts.columns, violations)


def find_constraint_violations(star: Star, pending: DataFrame) -> DataFrame:
    """Return one row per constraint violation in the pending loads."""
    checks = (
        struct(
            lit(rule.column).alias("column_name"),
            lit(rule.name).alias("rule"),
            rule.is_broken.alias("is_broken"),
        )
        for rule in build_foreign_key_rules() + build_value_rules()
    )
    check_results = with_known_keys(star, pending).select(
        "load_id", "row_no", inline(array(*checks))
    )
    return check_results.filter("is_broken").drop("is_broken")


def find_failing_loads(violations: DataFrame) -> DataFrame:
    """Return the loads to reject entirely, with their violation count and first invalid row."""
    return violations.groupBy("load_id").agg(
        F.count("*").alias("violation_count"), F.min("row_no").alias("first_row")
    )


def find_dimension_violations(star: Star) -> DataFrame:
    """Return one row per member, column and violated rule across the four dimensions."""
    violations_by_table = {
        table: _find_member_violations(star.table(table), table)
        for table in REQUIRED_COLUMNS
    }
    return labelled_union("table_name", violations_by_table)


def require_valid_dimensions(
    star: Star, fatal_rules: Sequence[str] = (UNIQUE, NOT_NULL)
) -> dict[tuple[str, str], int]:
    """Count violations per table and rule, raising `ConstraintError` for any of `fatal_rules`."""
    grouped = find_dimension_violations(star).groupBy("table_name", "rule")
    counts = sorted(grouped.agg(F.count("*"), F.min("column_name")).collect())
    for table, rule, count, column in counts:
        if rule in fatal_rules:
            raise ConstraintError(
                f"{table} has {count} breaches of '{rule}', such as in {column}"
            )
    return {(table, rule): count for table, rule, count, _ in counts}


def _find_member_violations(dimension_df: DataFrame, table: str) -> DataFrame:
    required_cols = REQUIRED_COLUMNS[table]
    length_limited_cols = [
        name for name in dimension_df.columns if name in MAX_COLUMN_LENGTHS
    ]
    rules = [Rule(name, NOT_NULL, isnull(name)) for name in required_cols]
    rules += [
        Rule(name, TOO_LONG, length(name) > MAX_COLUMN_LENGTHS[name])
        for name in length_limited_cols
    ]
    flagged_df = dimension_df
    for key in required_cols[:2]:
        key_counts = dimension_df.groupBy(key).agg(F.count(key).alias(f"{key}_uses"))
        flagged_df = lookup_join(
            flagged_df, key_counts.filter(f"{key}_uses > 1"), [key]
        )
        rules.append(Rule(key, UNIQUE, isnotnull(f"{key}_uses")))
    checks = (
        struct(
            lit(column).alias("column_name"),
            lit(rule).alias("rule"),
            col(column).cast("string").alias("found_value"),
            lit(MAX_COLUMN_LENGTHS[column] if rule == TOO_LONG else None)
            .cast("int")
            .alias("max_length"),
            is_violated.alias("is_broken"),
        )
        for column, rule, is_violated in rules
    )
    check_results = flagged_df.select(
        col(required_cols[0]).alias("member_id"), inline(array(*checks))
    )
    return check_results.filter("is_broken").drop("is_broken")
