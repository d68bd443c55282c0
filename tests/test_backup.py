"""Backups and restores. The damage to the backups is made up for the tests."""

import shutil
from pathlib import Path

import pytest

from tests.building import make_fact_series, to_sorted_tuples
from waitscope.streaming import runner
from waitscope.warehouse.tables import AUDIT, FACTS, QUALITY_REPORT


def test_stream_fails_to_start_when_checkpoint_was_not_restored(spark, warehouse):
    warehouse.commit({}, properties={"last_batch_of_rows": 3})
    with pytest.raises(FileNotFoundError, match="saved progress"):
        runner.start_append_stream(
            warehouse, "rows", spark.readStream.format("rate").load(), dict
        )
