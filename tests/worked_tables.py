"""Synthetic test tables, small enough to verify by hand, with nulls, ties and duplicates."""

from datetime import timedelta

from tests.building import (
    BIRCH,
    CEDAR,
    DIMENSIONS,
    NATION,
    NATIONAL,
    BASE_TIMESTAMP,
    REGIONAL,
    SCAN,
    make_fact,
    make_sheet_row,
    make_pending_fact,
    make_records,
    make_staged_rows,
)

NEXT_WEEK = BASE_TIMESTAMP + timedelta(days=7)

_CEDAR_SCAN = {"province_id": CEDAR, "procedure_id": SCAN}
_SUBREGION = _CEDAR_SCAN | {"reporting_level_id": REGIONAL}
_NATION = {"province_id": NATION, "reporting_level_id": NATIONAL}
_FACTS = {
    "a20": make_fact(None, 2020),
    "a21": make_fact(10, 2021),
    "a22": make_fact(20, 2022),
    "a23": make_fact(30, created_at=BASE_TIMESTAMP),
    "ab": make_fact(80, metric="BENCH"),
    "ap": make_fact(60, metric="P90"),
    "as": make_fact(None, metric="VOL", procedure_id=SCAN),
    "av1": make_fact(100, metric="VOL"),
    "av2": make_fact(150, metric="VOL"),
    "b07": make_fact(99, 2007, "P90", province_id=BIRCH),
    "b20": make_fact(None, 2020, province_id=BIRCH),
    "b21": make_fact(70, 2021, province_id=BIRCH),
    "b22": make_fact(50, 2022, province_id=BIRCH),
    "b23": make_fact(30, province_id=BIRCH),
    "bb": make_fact(80, metric="BENCH", province_id=BIRCH),
    "bv": make_fact(50, metric="VOL", province_id=BIRCH),
    "c23": make_fact(180, province_id=CEDAR),
    "cb": make_fact(None, metric="BENCH", province_id=CEDAR),
    "n21": make_fact(40, 2021, **_NATION),
    "n22": make_fact(40, 2022, **_NATION),
    "n23": make_fact(40, **_NATION),
    "nv": make_fact(210, metric="VOL", **_NATION),
    "s0": make_fact(12, **_CEDAR_SCAN),
    "s1": make_fact(4, region_name="North", **_SUBREGION),
    "s2": make_fact(8, region_name="North", **_SUBREGION),
    "s3": make_fact(8, region_name="South", **_SUBREGION),
    "s4": make_fact(28, region_name="Coast", **_SUBREGION),
    "sv": make_fact(7.5, metric="VOL", region_name="North", **_SUBREGION),
}
_L4_END_EVENT = (
    1,
    "l4",
    BASE_TIMESTAMP + timedelta(seconds=1.5),
    "completed",
    None,
    None,
    5,
    0,
)
_MINUTE_LATER = BASE_TIMESTAMP + timedelta(minutes=1)

TABLES = DIMENSIONS | {
    "fact_wait_times": [
        row | {"wait_time_id": fact_id} for fact_id, row in _FACTS.items()
    ],
    "audit_data_loads": make_records(
        "audit_data_loads",
        ("l1", BASE_TIMESTAMP, "a.xlsx", 9, 0, 0, 9, "failed", "bad", 10),
        ("l2", NEXT_WEEK, "a.xlsx", 9, 9, 0, 0, "completed", None, 30),
        ("l3", BASE_TIMESTAMP, None, None, None, None, None, "failed", None, 21),
        ("l4", BASE_TIMESTAMP, "b.xlsx", 5, None, None, None, "in_progress"),
        (
            "l5",
            BASE_TIMESTAMP,
            "materialized_view_refresh",
            0,
            None,
            None,
            None,
            "completed",
            None,
            4,
        ),
        ("l6",),
    ),
    "load_events": make_records(
        "load_events",
        _L4_END_EVENT,
        _L4_END_EVENT,
        (2, "new", BASE_TIMESTAMP, "in_progress", "c.xlsx", 3),
        (4, "new", _MINUTE_LATER, "failed", None, None, 0, 3, "late"),
        (3, "new", _MINUTE_LATER, "completed", None, None, 3, 0),
        (5, "no start", BASE_TIMESTAMP, "failed"),
    ),
    "pending_facts": [
        make_pending_fact("ok", 1, None),
        make_pending_fact("ok", 2, "-0.004"),
        make_pending_fact("bad", 1),
        make_pending_fact("bad", 2, "-0.005", year=1999, data_quality_flag="Good"),
        make_pending_fact(
            "bad",
            3,
            "99999999.995",
            province_id=None,
            procedure_id=7,
            region_name="x" * 101,
        ),
    ],
    "sheet_rows": make_staged_rows(
        "f",
        make_sheet_row(),
        make_sheet_row(province_territory=" Elm", indicator_name=" hip REPAIR\t"),
        make_sheet_row(province_territory="Elm", metric="volume"),
        make_sheet_row(province_territory="N/A", indicator_name="Hip%"),
        [None, "Provincial", None, "", "NULL", None, None, "5"],
        make_sheet_row(province_territory="Oak", data_year="1999"),
    ),
}
