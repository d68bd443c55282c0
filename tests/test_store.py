"""Tests for warehouse table isolation, storage layout and commit safety."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests.building import (
    DIMENSIONS,
    make_sheet_row,
    make_staged_rows,
    to_sorted_tuples,
)
from waitscope.operators.constraints import ConstraintError
from waitscope.sources.tables import create_literal_table
from waitscope.warehouse import Warehouse
from waitscope.warehouse.store import ConcurrentChangeError
from waitscope.warehouse.tables import FACTS, Table

COLUMNS = {"name": "string", "size": "int"}
LOG = Table("log", COLUMNS)
STATE = Table("state", COLUMNS, key=("name",))


@pytest.fixture
def rows(spark):
    return lambda **sizes: create_literal_table(spark, COLUMNS, sizes.items())


def test_append_upsert_and_overwrite(warehouse, rows):
    assert warehouse.read(LOG).isEmpty()
    for batch_df in (rows(a=1, b=1), rows(b=2, c=2), rows(c=None)):
        warehouse.add({LOG: batch_df, STATE: batch_df})
    assert warehouse.read(LOG).count() == 5
    assert to_sorted_tuples(warehouse.reopen().read(STATE)) == [
        ("a", 1),
        ("b", 2),
        ("c", None),
    ]
    warehouse.replace({LOG: rows(z=9)})
    assert to_sorted_tuples(warehouse.read(LOG)) == [("z", 9)]


def test_compaction_preserves_rows(warehouse, rows):
    warehouse.add({STATE: rows(a=1, b=1)})
    warehouse.add({STATE: rows(b=2)})
    warehouse.compact(STATE, LOG)
    [batch] = warehouse.batches(STATE)
    assert [batch in path for path in warehouse.unused_batches()] == [False, False]
    assert to_sorted_tuples(warehouse.read(STATE)) == [("a", 1), ("b", 2)]


def test_staged_rows_are_not_visible_before_commit(warehouse, rows):
    batches = warehouse.stage({LOG: rows(a=1)})
    assert warehouse.reopen().read(LOG).isEmpty()
    warehouse.commit(batches)
    assert warehouse.reopen().read(LOG).count() == 1


def test_multi_table_write_is_atomic(warehouse, rows):
    failing_df = rows(a=1).withColumn("size", raise_error("made up for the test"))
    with pytest.raises(PySparkException):
        warehouse.add({LOG: rows(a=1), STATE: failing_df})
    assert warehouse.reopen().version == 0


def test_reader_keeps_snapshot_when_table_is_overwritten(warehouse, rows):
    warehouse.add({LOG: rows(a=1)})
    reader = warehouse.reopen()
    warehouse.replace({LOG: rows(b=2)})
    assert to_sorted_tuples(reader.read(LOG)) == [("a", 1)]


def test_rejects_write_from_stale_version(warehouse, rows):
    stale_writer = warehouse.reopen()
    warehouse.add({LOG: rows(a=1)})
    with pytest.raises(ConcurrentChangeError):
        stale_writer.add({LOG: rows(b=2)})
    assert to_sorted_tuples(warehouse.reopen().read(LOG)) == [("a", 1)]


def test_root_path_supports_spaces_and_accents(spark, tmp_path, rows):
    warehouse = Warehouse(spark, str(tmp_path / "données de test"))
    warehouse.add({LOG: rows(a=1)})
    assert to_sorted_tuples(warehouse.reopen().read(LOG)) == [("a", 1)]
