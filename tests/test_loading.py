"""Tests that loads, merges and refreshes are atomic, audited and idempotent."""

import json
import os
from datetime import timedelta
from pathlib import Path

import pytest

from tests.building import (
    BASE_TIMESTAMP,
    make_sheet_row,
    make_fact_series,
    make_staged_rows,
    to_sorted_tuples,
    make_workbook,
)
from tests.comparing import assert_same_rows, run_sql
from waitscope.queries import loads
from waitscope.queries.shared_sql import WITH_STAGED
from waitscope.sources.inbox import new_temp_file_name
from waitscope.warehouse import Warehouse
from waitscope.warehouse.tables import AUDIT, FACTS, REJECTED_ROWS, SUMMARY, TRENDS

NEXT_DAY = BASE_TIMESTAMP + timedelta(days=1)


class FailingWarehouse(Warehouse):
    """Warehouse that simulates a disk-full error when staging the fact table."""

    def stage(self, dfs_by_table):
        if any(table.name == FACTS.name for table in dfs_by_table):
            raise OSError("No space left")
        return super().stage(dfs_by_table)


def test_workbook_load_matches_reference_sql_over_staged_rows(spark, odd_dir):
    expected_sql = f"""{WITH_STAGED}
        SELECT source_file,
               CASE WHEN count(*) FILTER (NOT is_blank) = 0 THEN 'invalid'
                    WHEN bool_or(outcome = 'invalid') THEN 'failed'
                    ELSE 'completed' END AS load_status,
               count(*) FILTER (NOT is_blank) AS records_processed,
               count(*) FILTER (outcome = 'filtered') AS records_filtered,
               if(load_status = 'failed', records_processed - records_filtered,
                  count(*) FILTER (outcome = 'unmapped')) AS records_failed,
               records_processed - records_filtered - records_failed AS records_inserted
        FROM workbook_files LEFT JOIN judged USING (source_file) GROUP BY source_file"""
    assert_same_rows(
        loads.workbook_load(spark, odd_dir), run_sql(odd_dir, expected_sql)
    )
