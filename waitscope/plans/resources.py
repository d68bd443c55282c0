"""Session settings, size estimates and shared storage for intermediate results."""

import math
import tempfile
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# For steps that each write out their result: deletes a step's shuffle files as soon as it finishes.
SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

TASK_ROWS_SETTING = "spark.waitscope.taskRows"
DEFAULT_TASK_ROWS = 1_000_000

# Minimum row count that justifies the overhead of a separate task.
_MIN_TASK_ROWS = 10_000

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024

# Timeout for observed metrics. They arrive as a listener event, which an overloaded driver may drop.
_OBSERVATION_SECONDS = 60

# Temp table paths that `stored` has written in this thread during the active `run_checkpointed_steps`.
_step_temp_tables: ContextVar[list[str]] = ContextVar("own_tables")

Result = TypeVar("Result")
Step = tuple[str, Callable[[DataFrame], DataFrame]]


def get_int_setting(spark: SparkSession, key: str, default: int) -> int:
    """Return a session config value as an integer."""
    return int(spark.conf.get(key, str(default)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    default_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return get_int_setting(
        spark,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
        default_partitions,
    )


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return enough tasks to use the cores and give each at most `spark.waitscope.taskRows` rows.

    Spark sizes tasks by compressed bytes, which is a poor predictor of the memory a sort needs.
    """
    min_tasks = math.ceil(
        row_count / get_int_setting(spark, TASK_ROWS_SETTING, DEFAULT_TASK_ROWS)
    )
    cores = spark.sparkContext.defaultParallelism
    return max(1, min_tasks, min(cores, row_count // _MIN_TASK_ROWS))


def repartition_by_range(rows: DataFrame, *columns: str) -> DataFrame:
    """Range-partition by `columns` into partitions that a task can sort or group in memory.

    Grouping by these columns then needs no further shuffle. The input is also scanned to count
    rows and to sample the range bounds, so it should be cheap to read.
    """
    return rows.repartitionByRange(
        estimate_task_count(rows.sparkSession, rows.count()), *columns
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and triggers no job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition an input that is too small to use every core, ahead of expensive per-row work."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if estimate_size_bytes(rows) > cores * _MIN_SPLIT_BYTES
        else rows.repartition(cores)
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the `spark.checkpoint.dir` directory, which every executor must be able to access.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or spark_context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="waitscope-")
    checkpoint_dir = checkpoint_dir.rstrip("/")
    if (
        f"{urlparse(checkpoint_dir).path}/"
        not in f"{spark_context.getCheckpointDir()}/"
    ):
        spark_context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path under the checkpoint directory."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so that the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def observed(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, Callable[..., list]]:
    """Return the observed DataFrame and a function to get its aggregates after an action reads all rows.

    The aggregates are collected as observed metrics and need no extra job. They are exact, even
    with task retries, provided there is no shuffle between `rows` and the action. If Spark fails
    to report them, they are recomputed from `rows` or from a copy passed to the function.
    """
    observation = Observation()
    aliased_aggregates = [
        aggregate.alias(f"figure_{i}") for i, aggregate in enumerate(aggregates)
    ]

    def get_metrics(fallback_df: DataFrame = rows) -> list:
        future = observation._jo.future()
        deadline = time.monotonic() + _OBSERVATION_SECONDS
        while not future.isCompleted() and time.monotonic() < deadline:
            time.sleep(0.005)
        metrics = (future.isCompleted() and observation.get) or fallback_df.agg(
            *aliased_aggregates
        ).first()
        return [metrics[f"figure_{i}"] for i in range(len(aliased_aggregates))]

    return rows.observe(observation, *aliased_aggregates), get_metrics


def materialize_with_aggregates(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Checkpoint `rows` and compute their aggregates in the same pass; see `observed`."""
    observed_df, get_metrics = observed(rows, *aggregates)
    checkpointed_df = materialize(observed_df)
    return checkpointed_df, get_metrics(checkpointed_df)


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to a temporary Parquet table and read it back.

    Unlike a checkpoint, the result is columnar and the optimizer knows its actual size.
    """
    path = new_work_folder(rows.sparkSession, purpose)
    rows.write.parquet(path)
    _step_temp_tables.get([]).append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_checkpointed_steps(rows: DataFrame, steps: Iterable[Step]) -> DataFrame:
    """Run named steps in sequence, writing each result with `stored` as input for the next step.

    Once a step's result is written, the previous result and any temp tables the step created are
    deleted, so a step must not keep references to them. Only the final result remains. Data that
    existed before the call is never deleted, and a failed step leaves its input in place.
    """
    temp_tables: list[str] = []
    token = _step_temp_tables.set(temp_tables)
    try:
        for name, step in steps:
            rows = stored(step(rows), name)
            while len(temp_tables) > 1:
                _delete_temp_table(rows.sparkSession, temp_tables.pop(0))
    finally:
        _step_temp_tables.reset(token)
        _step_temp_tables.get([]).extend(temp_tables)
    return rows


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across actions and unpersist on exit. Spark recomputes lost blocks."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs do not leave cores idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _delete_temp_table(spark: SparkSession, path: str) -> None:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    ).delete(hadoop_path, True)
