"""Parquet tables with atomic commits.

Spark writes each change to a new batch directory under its table. A small commit file then lists
the batches, or year partitions of batches, that make up each table, and readers scan only those.
A job that fails before committing therefore leaves no visible data, and no job deletes or
overwrites a file.

    <root>/_commits/000000000002.json
    <root>/fact_wait_times/batch=000000000002-9f3c.../data_year=2023/part-....parquet
"""

import json
import threading
import uuid
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct

from waitscope import schemas
from waitscope.domain import NATIONAL_NAME
from waitscope.plans.resources import run_concurrently
from waitscope.sources.files import Folder
from waitscope.sources.star import Star
from waitscope.sources.tables import create_literal_table
from waitscope.warehouse import catalog
from waitscope.warehouse.tables import FACTS, STAR_TABLES, Table

StagedBatches = dict[Table, str]
"""Batches that are written but not yet committed."""

Properties = Mapping[str, object]
"""Small JSON values committed atomically with the data, such as a job's progress."""

YearPartitions = dict[int, list[str]]
"""A table's partition directories, keyed by year."""

NATIONAL_NAME_PROPERTY = "national_name"

# Hex IDs make up most of the data, and Spark's default codec cannot compress them.
COMPRESSION = "zstd"

_COMMITS_DIR = "_commits"

# Readers skip pages using province_id min/max statistics. They can also skip row groups using the
# Bloom filter, which Parquet writes when cardinality is too high for dictionary encoding.
_DATA_SKIPPING_OPTIONS = {
    "parquet.page.row.count.limit": "1024",
    "parquet.bloom.filter.enabled#province_id": "true",
    "parquet.bloom.filter.expected.ndv#province_id": "100000",
}


class ConcurrentChangeError(RuntimeError):
    """Raised when another writer committed first. Reopen the warehouse and retry the job."""


class Warehouse:
    """A snapshot of a warehouse taken when it was opened, plus commits made through this instance.

    Supports any number of reader processes but only one writer at a time. The writer's threads may
    share an instance as long as none overwrites a table that another appends to. Pass `state` to
    open the warehouse as of that commit instead of the latest.
    """

    def __init__(self, spark: SparkSession, root: str, state: dict | None = None):
        self.spark = spark
        self.root = root
        self.folder = Folder(spark, root)
        self._lock = threading.Lock()
        self._state = state or {"version": 0, "batches": {}, "properties": {}}
        if not state and (
            latest_commit := self.folder.last_name(f"{_COMMITS_DIR}/*.json")
        ):
            self._state = json.loads(
                self.folder.read_text(f"{_COMMITS_DIR}/{latest_commit}")
            )

    def reopen(self) -> "Warehouse":
        """Return a new instance at the latest commit from any writer."""
        return Warehouse(self.spark, self.root)

    @property
    def state(self) -> dict:
        """The metadata of this instance's current commit."""
        return self._state

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._state["version"]

    @property
    def properties(self) -> Properties:
        return self._state["properties"]

    def batches(self, table: Table) -> list[str]:
        """Return a table's active batches, oldest first."""
        return self._state["batches"].get(table.name, [])

    def year_parts(
        self, table: Table, staged: StagedBatches | None = None
    ) -> YearPartitions:
        """Return a table's active partition directories by year, or those of its `staged` batch."""
        partitions = defaultdict(list)
        for batch in [staged[table]] if staged else self.batches(table):
            pattern = batch if "/" in batch else f"{batch}/data_year=*"
            for path in self.folder.paths(f"{table.name}/batch={pattern}"):
                partitions[int(path.rpartition("=")[2])].append(
                    path.rpartition("/batch=")[2]
                )
        return dict(sorted(partitions.items()))

    def star(self) -> Star:
        """Return the stored fact and dimension tables as a `Star` for use by the operators."""
        national_name = self.properties.get(NATIONAL_NAME_PROPERTY, NATIONAL_NAME)
        snapshot = Warehouse(self.spark, self.root, self._state)
        return Star(
            lambda name: snapshot.read(STAR_TABLES[name]),
            national_name,
            lambda: max(snapshot.year_parts(FACTS), default=None),
        )

    def read(self, table: Table) -> DataFrame:
        """Read a table's current rows. An unwritten table with a declared schema is empty."""
        return self._current_rows(table, self.batches(table))

    def read_parts(self, table: Table, partitions: Sequence[str]) -> DataFrame:
        """Read the given partitions (see `year_parts`) of a table without a key."""
        return self._current_rows(table, partitions)

    def read_staged(self, table: Table, staged: StagedBatches) -> DataFrame:
        """Read an uncommitted batch. Intended for the job that staged it."""
        return self._current_rows(table, [staged[table]])

    def add(
        self, dfs: Mapping[Table, DataFrame], properties: Properties | None = None
    ) -> None:
        """Append rows to tables in a single commit."""
        self.commit(self.stage(dfs), properties=properties)

    def replace(
        self, dfs: Mapping[Table, DataFrame], properties: Properties | None = None
    ) -> None:
        """Overwrite tables in a single commit."""
        self.commit(self.stage(dfs), replacing=dfs, properties=properties)

    def compact(self, *tables: Table) -> None:
        """Compact each multi-batch table into a single batch for faster reads."""
        fragmented = {
            table: self.read(table) for table in tables if len(self.batches(table)) > 1
        }
        if fragmented:
            self.replace(fragmented)

    def visible_folders(self) -> list[str]:
        """Return the active data directories of all tables, relative to the warehouse root."""
        batches = self._state["batches"]
        return [f"{name}/batch={batch}" for name in batches for batch in batches[name]]

    def unused_batches(self) -> list[str]:
        """Return the batch and year partition directories that were replaced or never committed.

        They are safe to delete once all jobs started before this call have finished.
        """
        active = {self.folder.path(name) for name in self.visible_folders()}
        active_batch_dirs = {path.rpartition("/data_year=")[0] for path in active}
        year_dirs = self.folder.paths("*/batch=*/data_year=*")
        candidates = [
            path
            for path in self.folder.paths("*/batch=*")
            if path not in active_batch_dirs
        ]
        candidates += [
            path for path in year_dirs if path.rpartition("/")[0] in active_batch_dirs
        ]
        return [path for path in candidates if path not in active]

    def stage(self, dfs: Mapping[Table, DataFrame]) -> StagedBatches:
        """Write a new batch for each table without committing it."""
        writes = [partial(self._write_batch, table, df) for table, df in dfs.items()]
        return dict(zip(dfs, run_concurrently(self.spark, writes), strict=True))

    def commit(
        self,
        staged: StagedBatches,
        replacing: Collection[Table] = (),
        properties: Properties | None = None,
        *,
        replacing_years: Collection[Table] = (),
        emptied_years: Collection[int] = (),
    ) -> None:
        """Atomically commit staged batches, overwriting tables in `replacing` and appending to the rest.

        Tables in `replacing_years` must have no key and use dynamic partition overwrite: only years
        present in the batch are replaced. Staged `by_year` tables also drop their existing
        partitions for `emptied_years`.
        """
        with self._lock:
            batches = dict(self._state["batches"])
            for table, batch in staged.items():
                retained = [] if table in replacing else self.batches(table)
                dropped_years = {*emptied_years} if table.by_year else set()
                if table in replacing_years:
                    dropped_years |= self.year_parts(table, staged).keys()
                if dropped_years:
                    partitions = self.year_parts(table)
                    retained = sorted(
                        path
                        for year in partitions.keys() - dropped_years
                        for path in partitions[year]
                    )
                batches[table.name] = [*retained, batch]
            version = self.version + 1
            state = {
                "version": version,
                "batches": batches,
                "properties": {**self.properties, **(properties or {})},
            }
            try:
                self.folder.write_text(
                    f"{_COMMITS_DIR}/{version:012d}.json", json.dumps(state)
                )
            except FileExistsError as error:
                raise ConcurrentChangeError(
                    f"Another writer has committed {error}"
                ) from error
            self._state = state
            catalog.refresh_views_after_commit(self)

    def new_batch(self) -> str:
        """Generate a unique batch name for the next commit."""
        return f"{self.version + 1:012d}-{uuid.uuid4().hex}"

    def path(self, table: Table, batch: str) -> str:
        """Return the path of a batch or one of its year partitions."""
        return self.folder.path(f"{table.name}/batch={batch}")

    def _write_batch(self, table: Table, df: DataFrame) -> str:
        batch = self.new_batch()
        if table.columns:
            df = schemas.conform_to_schema(df, table.columns)
        writer = df.write
        if table.by_year:
            if not table.is_arranged:
                # The row hash lets range partitioning split a large province, avoiding skew.
                df = df.repartitionByRange(
                    "data_year", "province_id", F.hash(*df.columns)
                )
            sort_columns = ("data_year", "metric_id", "province_id", "procedure_id")
            writer = df.sortWithinPartitions(*sort_columns).write.partitionBy(
                "data_year"
            )
            writer = writer.options(**_DATA_SKIPPING_OPTIONS)
        writer.option("compression", COMPRESSION).parquet(self.path(table, batch))
        return batch

    def _current_rows(self, table: Table, batches: Sequence[str]) -> DataFrame:
        if not batches:
            if not table.columns:
                raise LookupError(f"The table {table.name} has not been written yet")
            return create_literal_table(self.spark, table.columns)
        if not table.key or len(batches) == 1:
            return self._scan(table, batches).drop("batch")
        # Merge on read. The base batch is usually by far the largest, so it is anti-joined
        # rather than aggregated.
        base = self._scan(table, batches[:1]).drop("batch")
        deltas = self._scan(table, batches[1:])
        payload = struct(
            *(column for column in base.columns if column not in table.key)
        )
        latest = deltas.groupBy(*table.key).agg(
            max_by(payload, "batch").alias("content")
        )
        unchanged = base.join(deltas, [*table.key], "left_anti")
        upserts = latest.select(*table.key, "content.*").filter(table.is_present)
        return unchanged.unionByName(upserts).select(*base.columns)

    def _scan(self, table: Table, batches: Sequence[str]) -> DataFrame:
        reader = self.spark.read.option("basePath", self.folder.path(table.name))
        paths = [self.path(table, batch) for batch in batches]
        if not table.columns:
            return reader.parquet(*paths)
        columns = table.columns | {"batch": "string"}
        return reader.schema(schemas.to_ddl(columns)).parquet(*paths).select(*columns)
