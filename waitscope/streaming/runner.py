"""Run streaming queries that write to a warehouse with exactly-once semantics.

Checkpoints are stored inside the warehouse, so a restarted query resumes where it stopped. By
default a query processes the available data and terminates. With an `interval`, it keeps running
on a processing-time trigger.
"""

from collections.abc import Callable, Mapping
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from waitscope import schemas
from waitscope.plans.resources import cached, configured, is_local
from waitscope.sources.files import UNLIMITED_FILE_AGE
from waitscope.warehouse import Warehouse
from waitscope.warehouse.tables import Table

# There is no watermark, so state is never evicted. RocksDB keeps it off the executor heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# The state partition count is fixed when a query first starts, even if the cluster scales up later.
_LOCAL_STATE_PARTITIONS = 8
_CLUSTER_STATE_PARTITIONS = 200


def read_inbox(
    spark: SparkSession, directory: str, columns: schemas.Columns, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files arriving in a directory as a streaming DataFrame."""
    reader = spark.readStream.schema(schemas.to_ddl(columns)).option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(directory)


def start(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query. On restart, the last micro-batch may be replayed to `handle_batch`."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(handle_batch)
        .trigger(**trigger)
    )
    spark = stream.sparkSession
    # Every micro-batch checkpoints every state partition, and AQE cannot coalesce them.
    min_partitions = (
        _LOCAL_STATE_PARTITIONS if is_local(spark) else _CLUSTER_STATE_PARTITIONS
    )
    num_partitions = max(spark.sparkContext.defaultParallelism, min_partitions)
    settings = _STATE_STORE_SETTINGS | {
        "spark.sql.shuffle.partitions": str(num_partitions)
    }
    missing_settings = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    with configured(spark, missing_settings):
        return writer.start(
            checkpointLocation=warehouse.folder.path(f"_streams/{name}")
        )


def start_append_stream(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    to_tables: Callable[[DataFrame], Mapping[Table, DataFrame]],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends `to_tables(batch)` to the warehouse exactly once per micro-batch.

    The batch ID is committed atomically with the rows, so replayed batches are detected and skipped.
    """
    last_batch_key = f"last_batch_of_{name}"
    if last_batch_key in warehouse.properties and not warehouse.folder.has(
        f"_streams/{name}"
    ):
        # Missing checkpoint, e.g. after a restore. Batch IDs would restart at 0 and look like replays.
        raise FileNotFoundError(
            f"The stream {name} has stored rows but no saved progress"
        )

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > warehouse.properties.get(last_batch_key, -1):
            tables = to_tables(batch)
            with cached(batch) if len(tables) > 1 else nullcontext():
                warehouse.add(tables, {last_batch_key: batch_id})
        else:
            # Spark only commits a micro-batch's state when its rows are consumed.
            batch.write.format("noop").mode("append").save()

    return start(warehouse, name, stream, append_batch, interval)


def start_upsert_stream(
    warehouse: Warehouse,
    table: Table,
    aggregate: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts the updated rows of a streaming aggregation into a keyed table."""
    return start_append_stream(
        warehouse, table.name, aggregate, lambda batch: {table: batch}, interval
    )
