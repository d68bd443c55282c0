"""Column expressions that map values to labels. In each, the first matching branch applies.

Several scales look alike but belong to different reports and use different thresholds.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, lower, when

from waitscope.domain import (
    COMPLIANCE_ALERT_THRESHOLD,
    COMPLIANCE_FAILING_THRESHOLD,
    COMPLIANCE_GOAL,
)
from waitscope.functions.exact import round_off_float_noise

COMPLIANCE_GRADES = ("Excellent", "Good", "Fair", "Poor")

# A trend is flat below this absolute slope (days per year), and a weak fit below this R-squared.
FLAT_SLOPE_THRESHOLD = 0.5
WEAK_FIT_R_SQUARED = 0.3


def compliance_grade(percent: Column) -> Column:
    """Grade a compliance percentage or a target score on a 0-100 scale."""
    return (
        when(percent >= COMPLIANCE_GOAL, "Excellent")
        .when(percent >= COMPLIANCE_ALERT_THRESHOLD, "Good")
        .when(percent >= COMPLIANCE_FAILING_THRESHOLD, "Fair")
        .otherwise("Poor")
    )


def peer_grade(wait: Column, peer_total: Column, peer_count: Column) -> Column:
    """Grade a wait against the peer mean, passed as sum and count to keep the comparison exact."""
    scaled_wait = wait * peer_count
    return (
        when(scaled_wait <= peer_total * Decimal("0.9"), "Excellent")
        .when(scaled_wait <= peer_total * Decimal("1.1"), "Good")
        .when(scaled_wait <= peer_total * Decimal("1.3"), "Fair")
        .otherwise("Needs Improvement")
    )


def cancer_wait_status(days: Column) -> Column:
    """Grade the median wait for a cancer surgery against the four-week target."""
    return (
        when(days <= 28, "Meeting Target")
        .when(days <= 42, "Close to Target")
        .otherwise("Above Target")
    )


def data_status(record_count: Column, non_null_count: Column) -> Column:
    """Classify a group's completeness by how many of its facts have a non-null value."""
    return (
        when(record_count == 0, "No Data")
        .when(non_null_count == 0, "All Missing")
        .when(non_null_count < record_count, "Partial Data")
        .otherwise("Complete Data")
    )


def three_point_direction(oldest: Column, middle: Column, newest: Column) -> Column:
    """Classify three consecutive values as strictly increasing, strictly decreasing or variable."""
    return (
        when(oldest.isNull(), "Insufficient Data")
        .when((oldest < middle) & (middle < newest), "Increasing")
        .when((oldest > middle) & (middle > newest), "Decreasing")
        .otherwise("Variable")
    )


def trend_category(slope: Column, r_squared: Column) -> Column:
    """Classify a trend for the trend report. A non-positive slope counts as decreasing."""
    rounded_r2 = round_off_float_noise(r_squared)
    return (
        when(_is_flat_slope(slope) & (rounded_r2 < WEAK_FIT_R_SQUARED), "Stable")
        .when(rounded_r2 > 0.5, _direction(slope))
        .otherwise(concat(lit("Slightly "), _direction(slope)))
    )


def trend_class(slope: Column, r_squared: Column, percent_change: Column) -> Column:
    """Classify a trend for the full trend analysis, also using its first-to-last change."""
    rounded_r2 = round_off_float_noise(r_squared)
    strength_prefix = when(rounded_r2 > 0.6, "Strongly ").otherwise("Moderately ")
    return (
        when(rounded_r2 < WEAK_FIT_R_SQUARED, "No Clear Trend")
        .when(_is_flat_slope(slope) & (F.abs(percent_change) < 5), "Stable")
        .otherwise(concat(strength_prefix, _direction(slope)))
    )


def trend_strength(r_squared: Column) -> Column:
    """Grade a trend line's goodness of fit."""
    rounded_r2 = round_off_float_noise(r_squared)
    return (
        when(rounded_r2 < WEAK_FIT_R_SQUARED, "Weak")
        .when(rounded_r2 < 0.6, "Moderate")
        .otherwise("Strong")
    )


def trend_description(slope: Column, r_squared: Column) -> Column:
    """Describe a trend for use in narrative text."""
    rounded_r2 = round_off_float_noise(r_squared)
    return (
        when(rounded_r2 < WEAK_FIT_R_SQUARED, "No clear trend")
        .when(_is_flat_slope(slope), "Stable")
        .when(rounded_r2 > 0.6, _direction(slope))
        .otherwise(concat(lit("Slightly "), lower(_direction(slope))))
    )


def significant_trend_strength(r_squared: Column) -> Column:
    """Grade the strength of a statistically significant trend."""
    rounded_r2 = round_off_float_noise(r_squared)
    return (
        when(rounded_r2 > 0.7, "strong")
        .when(rounded_r2 > 0.4, "moderate")
        .otherwise("weak")
    )


def answer_status(is_answered: Column) -> Column:
    """Label a question as answered or as having insufficient data."""
    return when(is_answered, "answered").otherwise("insufficient_data")


def effect_size(cohens_d: Column) -> Column:
    """Grade Cohen's d; null if the input is null."""
    abs_d = round_off_float_noise(F.abs(cohens_d))
    return (
        when(abs_d < 0.2, "Small")
        .when(abs_d < 0.8, "Medium")
        .when(abs_d >= 0.8, "Large")
    )


def effect_magnitude(cohens_d: Column) -> Column:
    """Grade Cohen's d for narrative text, on a more conservative scale than `effect_size`."""
    abs_d = round_off_float_noise(F.abs(cohens_d))
    return (
        when(abs_d < 0.5, "small")
        .when(abs_d < 0.8, "moderate")
        .when(abs_d >= 0.8, "large")
    )


def _is_flat_slope(slope: Column) -> Column:
    return round_off_float_noise(F.abs(slope)) < FLAT_SLOPE_THRESHOLD


def _direction(slope: Column) -> Column:
    return when(slope > 0, "Increasing").otherwise("Decreasing")
