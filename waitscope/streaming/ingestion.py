"""Streaming ingestion of delivered workbooks and staged rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull
from pyspark.sql.streaming import StreamingQuery

from waitscope.functions import clock
from waitscope.operators import intake
from waitscope.sources import workbooks
from waitscope.sources.star import Star
from waitscope.streaming import runner
from waitscope.warehouse import Warehouse, loading
from waitscope.warehouse.tables import FACTS, REJECTED_ROWS, Table


def watch_workbooks(
    warehouse: Warehouse,
    star: Star,
    folder: str,
    files_per_batch: int,
    interval: str | None = None,
) -> StreamingQuery:
    """Load each workbook that arrives in a folder. Each load is atomic and audited.

    Replaying a batch is idempotent because completed loads are skipped. Without an `interval`, the
    call blocks until all pending files are loaded and returns the stopped query.
    """

    def load_batch(files_df: DataFrame, _: int) -> None:
        loading.load_workbooks(warehouse, star, files_df)

    ledger_dir = warehouse.folder.path("_streams/inbox-ledger")
    files_df = workbooks.stream_folder(
        warehouse.spark, folder, files_per_batch, ledger_dir
    )
    query = runner.start(
        warehouse, "inbox", files_df, load_batch, interval or "0 seconds"
    )
    if not interval:
        # Spark's `availableNow` trigger would stop a Python data source after its first batch.
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    return query


def watch_staged_rows(
    warehouse: Warehouse, star: Star, staged_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Write each staged row in a stream as either a fact or a rejected row with its outcome.

    A file's rows may span several micro-batches, so an invalid row does not block the others.
    """

    def route_rows(batch_df: DataFrame) -> dict[Table, DataFrame]:
        now = clock.utc_now()
        rejected_df = batch_df.filter(~intake.has_outcome(intake.ACCEPTED))
        return {
            FACTS: loading.as_facts(batch_df, now),
            REJECTED_ROWS: rejected_df.withColumn(
                "rejected_at", clock.timestamp_literal(now)
            ),
        }

    triaged_df = intake.triage_staged_rows(star, staged_df)
    return runner.start_append_stream(
        warehouse, "staged_rows", triaged_df, route_rows, interval
    )


def summarize_row_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the row count and first row number for each source file and outcome."""
    inserted_df = warehouse.read(FACTS).filter(isnotnull("source_file"))
    return (
        inserted_df.selectExpr("source_file", "source_row", "'inserted' AS outcome")
        .unionByName(
            warehouse.read(REJECTED_ROWS).select("source_file", "source_row", "outcome")
        )
        .groupBy("source_file", "outcome")
        .agg(count("*").alias("row_count"), F.min("source_row").alias("first_row"))
    )
