"""Domain constants for the wait-time data: codes, reporting periods and key columns."""

YearRange = tuple[int, int]
"""An inclusive (start year, end year) range."""

# Name of the province dimension row used for national totals.
NATIONAL_NAME = "Nationwide"

# Metric codes: median wait, 90th-percentile wait, number of cases, percent within benchmark.
P50 = "P50"
P90 = "P90"
VOL = "VOL"
BENCH = "BENCH"

PROVINCIAL_LEVEL = "Provincial"
REGIONAL_LEVEL = "Regional"
NATIONAL_LEVEL = "National"
CANCER_CATEGORY = "Cancer Surgery"

# Default reporting periods.
REPORT_YEAR = 2023
COVERED_YEARS = (2008, REPORT_YEAR)
TREND_YEARS = (2018, REPORT_YEAR)
RECENT_YEARS = (2020, REPORT_YEAR)
SUMMARY_YEARS = (2022, REPORT_YEAR)

# Compliance thresholds, as the percentage of cases within the benchmark.
COMPLIANCE_GOAL = 90
COMPLIANCE_ALERT_THRESHOLD = 75
COMPLIANCE_FAILING_THRESHOLD = 50

SIGNIFICANCE_LEVEL = 0.05
MIN_TREND_POINTS = 3

# Load statuses. An invalid load was rejected before any of its rows were processed.
IN_PROGRESS = "in_progress"
COMPLETED = "completed"
FAILED = "failed"
INVALID = "invalid"

# Load failure reasons: a row violated a fact constraint, or the facts could not be written.
RULE_VIOLATION = "rules"
STORE_ERROR = "store"

# Source name recorded in the audit table for refreshes of the derived tables.
REFRESH_SOURCE = "materialized_view_refresh"

# The measure column: days, cases or percent, depending on the metric.
VALUE_COLUMN = "indicator_result"

# Grouping key by province and procedure name; provinces that share a name are grouped together.
PROVINCE_PROCEDURE_COLUMNS = ("province_name", "procedure_name")
# Identifies a series: one metric of one procedure in one province, over all years and sub-regions.
SERIES_KEY = ("province_id", "procedure_id", "metric_id")
# Sort order of the facts within a series.
SERIES_SORT_COLUMNS = ("data_year", "reporting_level_id", "region_name", VALUE_COLUMN)
# Identifies a site: one procedure in one reporting area (a province or one of its sub-regions).
SITE_KEY = ("province_id", "procedure_id", "reporting_level_id", "region_name")
# The natural key of a fact.
FACT_NATURAL_KEY = (*SERIES_KEY, "reporting_level_id", "region_name", "data_year")
