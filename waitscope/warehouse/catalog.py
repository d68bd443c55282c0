"""Publish warehouse tables to a Spark catalog so that any session can query them by name.

Each table has two catalog objects. The external table `<name>_files` has a partition for every
directory ever committed. The view `<name>` filters it to the latest commit, so readers see a
consistent snapshot from before or after a commit, and never a partially written batch.
"""

from __future__ import annotations

import hashlib
import logging
import re
from collections.abc import Sequence
from typing import TYPE_CHECKING

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from waitscope import schemas
from waitscope.warehouse.tables import STAR_TABLES, SUMMARY, TRENDS, Table

if TYPE_CHECKING:
    from waitscope.warehouse.store import Warehouse

log = logging.getLogger(__name__)

DATABASE_PROPERTY = "catalog_database"
PUBLISHED_TABLES = (*STAR_TABLES.values(), TRENDS, SUMMARY)


def quote_identifier(name: str) -> str:
    """Quote a SQL identifier with backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Return a SQL string literal. Escapes `{` to prevent Spark's `${name}` variable substitution."""
    escaped = re.sub(r"[\\'{]", r"\\\g<0>", text)
    return f"'{escaped}'"


def unique_database_name(warehouse: Warehouse) -> str:
    """Return a unique database name derived from the warehouse URI."""
    return f"waitscope_{_short_hash(warehouse.folder.uri)}"


def create_database(warehouse: Warehouse, database: str) -> None:
    """Create the database under the warehouse root if it does not exist."""
    location = literal(warehouse.folder.path("_catalog"))
    warehouse.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION {location}"
    )


def publish(warehouse: Warehouse, database: str) -> None:
    """Publish the tables as views in a database, to be refreshed on every subsequent commit."""
    create_database(warehouse, database)
    comment = literal(_ownership_marker(warehouse))
    warehouse.spark.sql(
        f"COMMENT ON DATABASE {quote_identifier(database)} IS {comment}"
    )
    _refresh_views(warehouse, database)
    if warehouse.properties.get(DATABASE_PROPERTY) != database:
        warehouse.commit({}, properties={DATABASE_PROPERTY: database})


def refresh_views_after_commit(warehouse: Warehouse) -> None:
    """Refresh the published views, if any, to reflect the latest commit.

    The commit has already succeeded, so catalog errors are only logged. The next commit or
    `publish` call brings stale views up to date.
    """
    database = warehouse.properties.get(DATABASE_PROPERTY)
    catalog = warehouse.spark.catalog
    if not database:
        return
    try:
        owner = (
            catalog.databaseExists(database)
            and catalog.getDatabase(database).description
        )
        if owner == _ownership_marker(warehouse):
            _refresh_views(warehouse, database)
        else:
            log.warning(
                "This catalog has no database %s for %s", database, warehouse.root
            )
    except (Py4JJavaError, PySparkException):
        log.exception(
            "The views of %s are behind version %d", database, warehouse.version
        )


def register_external_table(
    warehouse: Warehouse, database: str, table: Table, bucket_spec: str = ""
) -> str:
    """Register an external table with the committed partitions and return its qualified name."""
    name = f"{quote_identifier(database)}.{table.name}_files"
    warehouse.spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {name} ({schemas.to_ddl(table.columns)}, batch string)
        USING parquet PARTITIONED BY ({"batch, data_year" if table.by_year else "batch"}) {bucket_spec}
        LOCATION {literal(warehouse.folder.path(table.name))}"""
    )
    partitions = warehouse.batches(table)
    if table.by_year:
        partitions = [
            partition
            for year_partitions in warehouse.year_parts(table).values()
            for partition in year_partitions
        ]
    partition_clauses = []
    for partition in partitions:
        batch, *year_spec = partition.split("/")
        partition_spec = ", ".join([f"batch = {literal(batch)}", *year_spec])
        partition_clauses.append(
            f"PARTITION ({partition_spec}) LOCATION {literal(warehouse.path(table, partition))}"
        )
    if partition_clauses:
        warehouse.spark.sql(
            f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(partition_clauses)}"
        )
    return name


def build_batch_predicate(batches: Sequence[str]) -> str:
    """Build a SQL predicate that filters an external table to the given batches or year partitions."""
    values_by_expr = {
        "batch": [batch for batch in batches if "/" not in batch],
        "concat(batch, '/data_year=', data_year)": [
            batch for batch in batches if "/" in batch
        ],
    }
    predicates = (
        f"{expr} IN ({', '.join(map(literal, values))})"
        for expr, values in values_by_expr.items()
        if values
    )
    return " OR ".join(predicates) or "false"


def _refresh_views(warehouse: Warehouse, database: str) -> None:
    catalog = warehouse.spark.catalog
    for table in PUBLISHED_TABLES:
        name = f"{quote_identifier(database)}.{table.name}"
        batches = warehouse.batches(table)
        state_marker = f"State {_short_hash(str(batches))}"
        if (
            not catalog.tableExists(name)
            or catalog.getTable(name).description != state_marker
        ):
            query = _current_rows(
                register_external_table(warehouse, database, table), table, batches
            )
            warehouse.spark.sql(
                f"CREATE OR REPLACE VIEW {name} COMMENT {literal(state_marker)} AS {query}"
            )


def _current_rows(external_table: str, table: Table, batches: Sequence[str]) -> str:
    """Build the SQL equivalent of `Warehouse.read`."""
    columns = ", ".join(table.columns)
    key = ", ".join(table.key)
    if not table.key or len(batches) < 2:
        return f"SELECT {columns} FROM {external_table} WHERE {build_batch_predicate(batches)}"
    return f"""
        WITH base AS (SELECT * FROM {external_table} WHERE {build_batch_predicate(batches[:1])}),
        later AS (SELECT * FROM {external_table} WHERE {build_batch_predicate(batches[1:])}),
        newest AS (SELECT max_by(struct({columns}), batch) AS content FROM later GROUP BY {key})
        SELECT {columns} FROM base ANTI JOIN later USING ({key})
        UNION ALL SELECT * FROM (SELECT content.* FROM newest) WHERE {table.is_present}"""


def _ownership_marker(warehouse: Warehouse) -> str:
    return f"The wait-time warehouse at {warehouse.folder.uri}"


def _short_hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]
