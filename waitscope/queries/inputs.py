"""Helpers that read inputs and create working warehouses for the built-in queries."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from waitscope import schemas
from waitscope.plans.resources import repartition_if_small, new_work_folder
from waitscope.sources import archive, workbooks
from waitscope.sources.staged import read_staged_rows
from waitscope.sources.star import Star
from waitscope.sources.tables import read_table, table_path
from waitscope.warehouse import Warehouse, provisioning
from waitscope.warehouse.tables import FACTS, Table


class UnpackedInbox(NamedTuple):
    """Path and file count of a directory of extracted source files."""

    folder: str
    file_count: int


def read_staged_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged rows, validating that the required columns are present."""
    return repartition_if_small(
        read_staged_rows(spark, table_path(data_dir, "sheet_rows"))
    )


def pending_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the mapped fact rows of loads that have not been written yet."""
    return repartition_if_small(read_table(spark, data_dir, "pending_facts"))


def read_workbook_lines(
    spark: SparkSession, data_dir: str, *, all_cells: bool = False
) -> DataFrame:
    """Read and decode the archived workbooks."""
    archive_df = repartition_if_small(read_table(spark, data_dir, "workbook_files"))
    return workbooks.decode(archive_df, all_cells=all_cells)


def unpack_workbooks(spark: SparkSession, data_dir: str) -> UnpackedInbox:
    """Extract the archived workbooks to files in a new directory."""
    inbox_dir = new_work_folder(spark, "workbooks")
    archive_df = repartition_if_small(read_table(spark, data_dir, "workbook_files"))
    return UnpackedInbox(inbox_dir, archive.unpack_archive(archive_df, inbox_dir))


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the session's shared work directory."""
    return Warehouse(spark, new_work_folder(spark, "warehouse"))


def create_warehouse_with_tables(
    spark: SparkSession, star: Star, *tables: Table
) -> Warehouse:
    """Create a warehouse seeded with copies of the given star schema tables."""
    warehouse = create_empty_warehouse(spark)
    warehouse.add(provisioning.copies(star, *tables))
    return warehouse


def append_facts(warehouse: Warehouse, facts_df: DataFrame) -> None:
    """Append rows directly to the fact table, bypassing the load process."""
    warehouse.add({FACTS: schemas.add_missing_columns(facts_df, FACTS.columns)})
