"""Dimension seed data for the wait times reported by Canadian provinces."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from waitscope import schemas
from waitscope.sources.star import Star
from waitscope.sources.tables import create_literal_table

CANADA = "Canada"

# Reporting areas: code, name and region.
PROVINCES = (
    ("AB", "Alberta", "Western Canada"),
    ("BC", "British Columbia", "Western Canada"),
    ("MB", "Manitoba", "Central Canada"),
    ("NB", "New Brunswick", "Atlantic Canada"),
    ("NL", "Newfoundland and Labrador", "Atlantic Canada"),
    ("NS", "Nova Scotia", "Atlantic Canada"),
    ("ON", "Ontario", "Central Canada"),
    ("PE", "Prince Edward Island", "Atlantic Canada"),
    ("QC", "Quebec", "Central Canada"),
    ("SK", "Saskatchewan", "Western Canada"),
    ("CA", CANADA, "National"),
)

# Procedures: code, name, category, whether it is a surgery, and the target in days.
PROCEDURES = (
    ("BLAD_SURG", "Bladder Cancer Surgery", "Cancer Surgery", True, 28),
    ("BRST_SURG", "Breast Cancer Surgery", "Cancer Surgery", True, 28),
    ("CABG", "CABG", "Cardiac Surgery", True, 14),
    ("CATA_SURG", "Cataract Surgery", "Ophthalmology", True, 182),
    ("COLR_SURG", "Colorectal Cancer Surgery", "Cancer Surgery", True, 28),
    ("CT_SCAN", "CT Scan", "Diagnostic Imaging", False, 30),
    ("HIP_FRAC", "Hip Fracture Repair", "Orthopedic Surgery", True, 2),
    (
        "HIP_FRAC_EI",
        "Hip Fracture Repair/Emergency and Inpatient",
        "Orthopedic Surgery",
        True,
        None,
    ),
    ("HIP_REPL", "Hip Replacement", "Orthopedic Surgery", True, 182),
    ("KNEE_REPL", "Knee Replacement", "Orthopedic Surgery", True, 182),
    ("LUNG_SURG", "Lung Cancer Surgery", "Cancer Surgery", True, 28),
    ("MRI_SCAN", "MRI Scan", "Diagnostic Imaging", False, 90),
    ("PROST_SURG", "Prostate Cancer Surgery", "Cancer Surgery", True, 28),
    ("RAD_THER", "Radiation Therapy", "Cancer Treatment", False, 28),
)

# Metrics: code, name, type and unit.
METRICS = (
    ("P50", "50th Percentile", "percentile", "Days"),
    ("P90", "90th Percentile", "percentile", "Days"),
    ("VOL", "Volume", "volume", "Number of cases"),
    ("BENCH", "% Meeting Benchmark", "benchmark", "Proportion"),
)

# Reporting levels: code and name.
LEVELS = (("PROV", "Provincial"), ("REG", "Regional"), ("NAT", "National"))


def build_canadian_star(spark: SparkSession) -> Star:
    """Build a star schema with Canadian dimensions and targets, and empty fact and audit tables."""
    targets = [(name, days) for _, name, *_, days in PROCEDURES if days is not None]
    tables = {
        "dim_provinces": _build_dimension(spark, schemas.PROVINCES, PROVINCES),
        "dim_procedures": _build_dimension(
            spark, schemas.PROCEDURES, _drop_targets(PROCEDURES)
        ),
        "dim_metrics": _build_dimension(spark, schemas.METRICS, METRICS),
        "dim_reporting_levels": _build_dimension(spark, schemas.LEVELS, LEVELS),
        "wait_targets": create_literal_table(spark, schemas.TARGETS, targets),
        "fact_wait_times": create_literal_table(spark, schemas.FACTS),
        "audit_data_loads": create_literal_table(spark, schemas.AUDIT),
    }
    return Star(tables.__getitem__, CANADA)


def _drop_targets(procedures: Sequence[tuple]) -> list[tuple]:
    return [procedure[:-1] for procedure in procedures]


def _build_dimension(
    spark: SparkSession, columns: schemas.Columns, members: Sequence[tuple]
) -> DataFrame:
    """Build a dimension with sequential surrogate keys. Columns without seed values are null."""
    seeded_columns = [name for name in columns if name != "description"][
        : len(members[0]) + 1
    ]
    rows = [(member_id, *member) for member_id, member in enumerate(members, 1)]
    dimension_df = create_literal_table(
        spark, {name: columns[name] for name in seeded_columns}, rows
    )
    return schemas.conform_to_schema(
        schemas.add_missing_columns(dimension_df, columns), columns
    )
