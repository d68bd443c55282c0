"""Generate small, deliberately dirty versions of all input tables. All data is synthetic.

The data covers edge cases missing from the sample tables: orphaned facts, duplicate names in every
dimension, wildcards and backslashes in names, negative and extreme values, years outside the
reporting periods, and data skew (one series, file and load each hold a large share of their table).
"""

from datetime import datetime, timedelta
from random import Random

from tests import building
from tests.building import BASE_TIMESTAMP, to_decimal, make_fact, make_records

PROVINCE_NAMES = [
    "Greater Ostrevane",
    "Nationwide",
    "Nationwide",
    "North Fen",
    "North Fen",
    "Fen",
    'new Île, "d\'Or"',
    "New 100% Pure_Land",
    "New\\Northland",
    "all",
    "Two\nLines",
    "ＡＢ Wide",
    "😀 Smile",
    " padded north ",
    "No Facts At All",
]
PROCEDURES = [
    ("Hip Repair", "Joint Surgery", True),
    ("Hip Repair/Urgent", "Joint Surgery", True),
    ("Tumour Removal", "Cancer Surgery", True),
    ("Tumour Removal", "Imaging", None),
    ("Échographie", "Imaging", False),
    ("Never Reported", "Cancer Surgery", None),
]
SEARCH_PATTERNS = [
    "",
    "%",
    "_",
    "n",
    "NEW",
    "fen",
    "n%h",
    "f_n",
    "\\",
    "100%",
    "e_l",
    "😀",
    "_ smile",
    "zz",
]

_VALUES = [
    None,
    0,
    0,
    1,
    10,
    10,
    20,
    28,
    30,
    42,
    50,
    75,
    90,
    90.01,
    12.25,
    10.5,
    100,
    120,
]
_EXTREME_VALUES = [-5, -1500.5, 999.99, 1000, 2500, 123456.78]
_YEARS = [
    2003,
    2007,
    2008,
    2012,
    2017,
    2018,
    2019,
    2020,
    2021,
    2022,
    2022,
    2023,
    2023,
    2024,
]
_REGIONS = [None, None, None, "", "East", "east", "Ünder"]
_TIMESTAMPS = [
    None,
    datetime(2020, 3, 8, 2, 30),
    datetime(2024, 1, 1),
    datetime(2024, 11, 3, 1, 30, 0, 5),
]
_YEAR_CELLS = [
    None,
    "",
    " ",
    "N/A",
    "2007",
    "2023.5",
    "2020.5",
    "2.02e3",
    "+2019",
    "2019FY",
    "1e999",
]
_RESULT_CELLS = [
    *(
        None,
        "NaN",
        " NaN",
        "12d",
        "1,034",
        "<5",
        "0x1p3",
        "Infinity",
        "1e999",
        ".",
        "1e",
        "١٢",
    ),
    *(
        "1.005",
        "2.675",
        "12.344999999999999999",
        "1.250E+01",
        ".5",
        "5.",
        "+8",
        "-0.004",
        "\t7\n",
    ),
    *("99999999.994", "1e-400", "0e50"),
]
_BAD_RESULT_CELLS = ["-0.005", "-1", "99999999.995", "1e30"]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    facts = _generate_facts(rng)
    files = _generate_source_files(rng)
    return {
        **_generate_dimensions(),
        "fact_wait_times": facts,
        "sheet_rows": [
            row
            for name, file_rows in files.items()
            for row in building.make_staged_rows(name, *file_rows)
        ],
        "workbook_files": _generate_workbooks(files),
        "pending_facts": _generate_pending_facts(rng, facts),
        "audit_data_loads": _generate_audit_rows(rng),
        "load_events": _generate_events(rng),
        "comparison_requests": _generate_requests(rng),
    }


def _generate_dimensions() -> dict[str, list[dict]]:
    provinces = (
        (
            province_id,
            f"P{province_id}",
            name,
            [None, "Coast", "Coast", ""][province_id % 4],
        )
        for province_id, name in enumerate(PROVINCE_NAMES, 1)
    )
    procedures = (
        (procedure_id, f"Q{procedure_id}", name, category, None, is_surgery)
        for procedure_id, (name, category, is_surgery) in enumerate(PROCEDURES, 1)
    )
    targets = [
        ("Hip Repair", 9),
        ("Tumour Removal", 45),
        ("Échographie", 0),
        ("hip repair", 5),
    ]
    duplicate_volume_metric = make_records(
        "dim_metrics", (5, "VOL2", "Volume", "a type too long to store")
    )
    return building.DIMENSIONS | {
        "dim_provinces": make_records("dim_provinces", *provinces),
        "dim_procedures": make_records("dim_procedures", *procedures),
        "dim_metrics": building.DIMENSIONS["dim_metrics"] + duplicate_volume_metric,
        "wait_targets": make_records("wait_targets", *targets),
    }


def _generate_facts(rng: Random) -> list[dict]:
    def generate_fact(**overrides: object) -> dict:
        preset_value = rng.choice([*_VALUES, rng.choice(_EXTREME_VALUES)])
        columns = {
            "wait_time_id": f"{rng.getrandbits(64):x}",
            "province_id": rng.randrange(len(PROVINCE_NAMES)),
            "procedure_id": rng.randrange(len(PROCEDURES)),
            "metric_id": rng.choice([0, 1, 1, 1, 1, 2, 3, 3, 4, 4, 5]),
            "reporting_level_id": rng.choice([0, 1, 1, 1, 1, 2, 2, 3]),
            "region_name": rng.choice(_REGIONS),
            "data_quality_flag": rng.choice([None, "good", "poor"]),
            "created_at": rng.choice(_TIMESTAMPS),
        }
        value = preset_value if rng.random() < 0.5 else rng.randrange(20000) / 100
        return make_fact(value, rng.choice(_YEARS), **columns | overrides)

    hot_key = {
        "province_id": 1,
        "procedure_id": 1,
        "metric_id": 1,
        "reporting_level_id": 2,
    }
    facts = [generate_fact() for _ in range(1400)]
    facts += [
        generate_fact(**hot_key, region_name=f"Zone {i % 40}") for i in range(400)
    ]
    facts += [
        generate_fact(**hot_key, region_name="Zone 1", data_year=2023)
        for _ in range(300)
    ]

    # Edge-case series: constant, all zero, perfectly linear, starting at zero, and single-year.
    series_by_procedure = {
        1: [7, 7, 7, 7],
        2: [0, 0, 0],
        3: [900.5, 1000, 1099.5],
        5: [0, 0.25, 0.5],
    }
    facts = [row for row in facts if row["province_id"] != 6]
    for procedure_id, values in series_by_procedure.items():
        facts += building.make_fact_series(
            values, 2020, province_id=6, procedure_id=procedure_id
        )
    facts = [
        row for row in facts if (row["province_id"], row["procedure_id"]) != (10, 1)
    ]
    return facts + [make_fact(value, province_id=10) for value in (3, 4, 8)]


def _generate_source_files(rng: Random) -> dict[str, list[list]]:
    def maybe_corrupt(name: str) -> str | None:
        variants = [
            name.upper(),
            f"\xa0{name}\t",
            None,
            "NA",
            " ",
            rng.choice(SEARCH_PATTERNS),
        ]
        return name if rng.random() < 0.85 else rng.choice(variants)

    def generate_row(allow_violations: bool) -> list:
        if rng.random() < 0.05:
            return [
                None,
                "Provincial",
                None,
                "",
                "n/a",
                None,
                None,
                rng.choice([None, "3"]),
            ]
        return [
            maybe_corrupt(rng.choice(PROVINCE_NAMES)),
            maybe_corrupt(rng.choice(["Provincial", "Regional"])),
            rng.choice(
                [None, "N/A", " East ", "😀" * 100, *["x" * 101] * allow_violations]
            ),
            maybe_corrupt(rng.choice(PROCEDURES)[0]),
            maybe_corrupt(
                rng.choice(["50th Percentile", "Volume", "% Meeting Benchmark"])
            ),
            rng.choice([rng.choice(_YEAR_CELLS), "2008", "2023", " 2015.0"]),
            rng.choice([None, " Days"]),
            rng.choice(_RESULT_CELLS + _BAD_RESULT_CELLS * allow_violations),
        ]

    files = {
        f"file {n}.xlsx": [generate_row(n % 3 == 0) for _ in range(n * 4)]
        for n in range(1, 13)
    }
    return files | {
        "_café 100%+: a/b.xlsx": [generate_row(False) for _ in range(200)],
        "searches.xlsx": [
            building.make_sheet_row(province_territory=pattern)
            for pattern in SEARCH_PATTERNS
        ],
        "blank.xlsx": [[None] * 7 + ["1"]],
    }


def _generate_workbooks(files: dict[str, list[list]]) -> list[dict]:
    contents = {name: building.make_workbook(*rows) for name, rows in files.items()}
    contents |= {"empty.xlsx": b"", ".cut off.xlsx": contents["file 1.xlsx"][:300]}
    return make_records(
        "workbook_files",
        *((name, BASE_TIMESTAMP, data) for name, data in contents.items()),
    )


def _generate_pending_facts(rng: Random, facts: list[dict]) -> list[dict]:
    foreign_keys = ("province_id", "procedure_id", "metric_id", "reporting_level_id")
    matched_facts = [row for row in facts if all(row[key] for key in foreign_keys)]
    violations = [
        *({key: value} for key in foreign_keys for value in (None, 0)),
        *({"data_year": year} for year in (None, 1999, 2031)),
        *(
            {"indicator_result": to_decimal(value)}
            for value in ("-0.005", "99999999.995", "1e13")
        ),
        {"data_quality_flag": "Good", "region_name": "é" * 101},
    ]
    rows = []
    for load_index, row_count in enumerate([200] + [8] * 30):
        prepared_at = BASE_TIMESTAMP + timedelta(hours=rng.randrange(3))
        for row_no in range(row_count):
            row = rng.choice(matched_facts) | rng.choice([{}, {}, {"data_year": 2030}])
            value = rng.choice([*_VALUES, "-0.0049", "10.005", "99999999.9949"])
            load_metadata = {
                "load_id": f"load-{load_index}",
                "row_no": row_no,
                "prepared_at": prepared_at,
            }
            rows.append(row | load_metadata | {"indicator_result": to_decimal(value)})
        if 0 < load_index <= len(violations):
            rows[-1] |= violations[load_index - 1]
    return rows


def _generate_audit_rows(rng: Random) -> list[dict]:
    return [
        {
            "load_id": f"load-{load_index}",
            "load_timestamp": rng.choice(
                [None, *(BASE_TIMESTAMP - timedelta(days=d) for d in range(20))]
            ),
            "source_file": rng.choice(
                [None, "", "a", "b", "c", "materialized_view_refresh"]
            ),
            "records_inserted": rng.choice([None, 5]),
            "records_updated": rng.choice([None, 1]),
            "load_status": rng.choice(
                [None, "completed", "failed", "in_progress", "Failed"]
            ),
            "error_message": rng.choice([None, "line one\nline two"]),
            "load_duration_seconds": rng.choice([None, -1, 0, 7, 1500, 2_000_000_000]),
        }
        for load_index in range(60)
    ]


def _generate_events(rng: Random) -> list[dict]:
    events = [
        {
            "event_id": event_id,
            "load_id": f"load-{rng.choice([45, *range(40, 100)])}",
            "event_time": BASE_TIMESTAMP
            + timedelta(seconds=rng.choice([-7200.5, -0.5, 0, 2.5, 3600])),
            "load_status": rng.choice(
                ["in_progress"] * 3 + ["completed", "failed", "paused"]
            ),
            "source_file": rng.choice([None, "a", "b"]),
            "records_processed": rng.choice([None, 8, 9]),
            "records_inserted": rng.choice([None, 1, 2]),
            "error_message": rng.choice([None, "stopped"]),
        }
        for event_id in range(130)
    ]
    return events + rng.choices(events, k=30)


def _generate_requests(rng: Random) -> list[dict]:
    def sample_province() -> str | None:
        return rng.choice(
            [None, *SEARCH_PATTERNS, *PROVINCE_NAMES * 3, *PROVINCE_NAMES[:1] * 15]
        )

    def sample_years() -> list[int | None] | None:
        edge_cases = [None, [], [None], [2023, None, 2023], rng.choices(_YEARS, k=3)]
        return rng.choice([*edge_cases, _YEARS, rng.choices(_YEARS, k=12)])

    procedures = [None, "REPAIR", "%", "éCHO", *[name for name, *_ in PROCEDURES] * 3]
    rows = (
        (
            n,
            sample_province(),
            sample_province(),
            rng.choice(procedures),
            sample_years(),
        )
        for n in range(400)
    )
    return make_records("comparison_requests", *rows)
