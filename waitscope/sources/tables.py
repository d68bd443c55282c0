"""Helpers for reading input tables and creating small in-memory ones."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waitscope import schemas
from waitscope.schemas import Columns


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of an input table under `data_dir`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    reader = spark.read.schema(schemas.to_ddl(schemas.INPUT_TABLES[name]))
    return reader.parquet(table_path(data_dir, name))


def create_literal_table(
    spark: SparkSession, columns: Columns, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small local relation that the optimizer can inspect and needs no Python worker."""
    schema = StructType.fromDDL(schemas.to_ddl(columns))
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
