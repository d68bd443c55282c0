"""Backfill a streaming job's tables by replaying historical rows as a stream."""

import math

from pyspark.sql import DataFrame

from waitscope.plans.resources import new_work_folder
from waitscope.sources.files import Folder
from waitscope.streaming.runner import read_inbox

DEFAULT_BATCH_COUNT = 3


def replay_as_stream(
    df: DataFrame, num_batches: int = DEFAULT_BATCH_COUNT
) -> DataFrame:
    """Replay `df` as a stream of about `num_batches` micro-batches, in no particular order."""
    spark = df.sparkSession
    inbox_dir = new_work_folder(spark, "inbox")
    rows_per_file = compute_batch_size(
        df.count(), num_batches * spark.sparkContext.defaultParallelism
    )
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(inbox_dir)
    file_count = Folder(spark, inbox_dir).count("part-*")
    return read_inbox(
        spark, inbox_dir, dict(df.dtypes), compute_batch_size(file_count, num_batches)
    )


def compute_batch_size(num_items: int, num_batches: int = DEFAULT_BATCH_COUNT) -> int:
    """Return the batch size needed to fit `num_items` into `num_batches` batches."""
    return max(1, math.ceil(num_items / num_batches))
