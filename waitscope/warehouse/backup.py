"""Consistent online backups of a warehouse, and verified restores.

A commit lists the folders of every table, and those folders are immutable. Copying the folders of
one commit therefore gives a point-in-time snapshot of the whole warehouse, without locking it or
pausing loads. Executors copy the files byte for byte, which preserves their layout and shuffles
only file names.

    <backup>/data/...        the data files, in the same directory layout as the warehouse
    <backup>/inventory/      the name and SHA-256 digest of each file
    <backup>/manifest.json   the commit state and table checksums; written last

Backups do not include streaming checkpoints or SQL catalog objects.
"""

import hashlib
import json
import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSelector, FileSystem
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from waitscope.plans.resources import get_shuffle_partitions
from waitscope.sources.files import Folder
from waitscope.sources.tables import create_literal_table
from waitscope.warehouse import catalog, tracking
from waitscope.warehouse.store import Warehouse
from waitscope.warehouse.tables import STAR_TABLES

_MANIFEST = "manifest.json"
_INVENTORY = "inventory"
_DATA = "data"
_INVENTORY_SCHEMA = "name string, sha256 string"
_CHUNK_BYTES = 8 * 1024 * 1024


class BackupError(RuntimeError):
    """Raised when a backup is incomplete or corrupt. None of its data has been committed."""


def back_up(warehouse: Warehouse, folder: str) -> int:
    """Back up the warehouse's latest commit to an empty folder and return the commit version."""
    spark = warehouse.spark
    snapshot = warehouse.reopen()
    backup = Folder(spark, folder)
    if backup.count("*"):
        raise FileExistsError(f"A backup needs an empty folder, and {folder} is not")
    copied_df = _copy_files(
        _list_committed_files(snapshot),
        snapshot.folder,
        Folder(spark, backup.path(_DATA)),
    )
    copied_df.write.parquet(backup.path(_INVENTORY))
    inventory_df = _read_inventory(spark, backup)
    if missing_file := inventory_df.filter("sha256 IS NULL").first():
        raise BackupError(f"{missing_file.name} was deleted while it was being saved")
    content = json.dumps(
        {
            "state": snapshot.state,
            "checksums": _compute_checksums(snapshot, inventory_df),
        }
    )
    backup.write_text(
        _MANIFEST, json.dumps({"sha256": _sha256(content), "content": content})
    )
    return snapshot.version


def restore(spark: SparkSession, folder: str, root: str) -> Warehouse:
    """Restore a warehouse to `root` using only the backup in `folder`.

    `root` must not already contain a warehouse. The restore is committed only if every file matches
    its recorded digest, and the fact, dimension and audit tables, read from the new location, match
    their recorded row counts and checksums.
    """
    backup = Folder(spark, folder)
    if Warehouse(spark, root).version:
        raise FileExistsError(f"There is a warehouse at {root} already")
    if not backup.has(_MANIFEST):
        raise BackupError(f"{folder} holds no finished backup")
    try:
        manifest = _read_manifest(backup)
        restored = Warehouse(spark, root, manifest["state"])
        inventory_df = _read_inventory(spark, backup)
        copied_df = _copy_files(
            inventory_df, Folder(spark, backup.path(_DATA)), restored.folder
        )
        mismatch_count, example_file = (
            copied_df.exceptAll(inventory_df).agg(count("*"), F.min("name")).first()
        )
        if mismatch_count:
            raise BackupError(
                f"{mismatch_count} saved files are missing or altered, such as {example_file}"
            )
        if _compute_checksums(restored, inventory_df) != manifest["checksums"]:
            raise BackupError(
                f"The rows restored from {folder} differ from the saved ones"
            )
    except (KeyError, ValueError, Py4JJavaError, PySparkException) as error:
        raise BackupError(
            f"The backup in {folder} could not be restored: {error}"
        ) from error
    restored.commit({}, properties={catalog.DATABASE_PROPERTY: None})
    return restored


def _read_manifest(backup: Folder) -> dict:
    envelope = json.loads(backup.read_text(_MANIFEST))
    if _sha256(envelope["content"]) != envelope["sha256"]:
        raise BackupError(f"{backup.path(_MANIFEST)} has been altered")
    return json.loads(envelope["content"])


def _read_inventory(spark: SparkSession, backup: Folder) -> DataFrame:
    return spark.read.schema(_INVENTORY_SCHEMA).parquet(backup.path(_INVENTORY))


def _compute_checksums(warehouse: Warehouse, inventory_df: DataFrame) -> dict[str, str]:
    tables = {name: warehouse.read(table) for name, table in STAR_TABLES.items()}
    return tracking.fingerprints(tables | {_INVENTORY: inventory_df})


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _list_committed_files(warehouse: Warehouse) -> DataFrame:
    """List the files of all committed batches, with `name` relative to the warehouse root."""
    uri = warehouse.folder.arrow_uri

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for folder in (
            folder for batch in batches for folder in batch["folder"].to_pylist()
        ):
            entries = fs.get_file_info(FileSelector(f"{root}/{folder}", recursive=True))
            paths = (
                entry.path
                for entry in entries
                if entry.is_file and entry.extension != "crc"
            )
            names = [path.removeprefix(f"{root}/") for path in paths]
            yield pa.record_batch({"name": pa.array(names, pa.string())})

    folders_df = create_literal_table(
        warehouse.spark, {"folder": "string"}, zip(warehouse.visible_folders())
    )
    return folders_df.mapInArrow(list_files, "name string")


def _copy_files(names: DataFrame, source: Folder, target: Folder) -> DataFrame:
    """Copy files and return each file's name and SHA-256 digest, which is null for a missing file.

    The copy is lazy: it runs when the returned DataFrame is evaluated.
    """
    source_uri = source.arrow_uri
    target_uri = target.arrow_uri

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source_fs, source_root = FileSystem.from_uri(source_uri)
        target_fs, target_root = FileSystem.from_uri(target_uri)
        for batch in batches:
            digests = [
                _copy_file(
                    source_fs,
                    f"{source_root}/{name}",
                    target_fs,
                    f"{target_root}/{name}",
                )
                for name in batch["name"].to_pylist()
            ]
            yield batch.append_column("sha256", pa.array(digests, pa.string()))

    num_partitions = get_shuffle_partitions(names.sparkSession)
    return (
        names.select("name")
        .repartition(num_partitions, "name")
        .mapInArrow(copy_partition, _INVENTORY_SCHEMA)
    )


def _copy_file(
    source_fs: FileSystem, source: str, target_fs: FileSystem, target: str
) -> str | None:
    """Copy one file and return its SHA-256 digest, or None if the source is missing.

    The data is written to a temporary file and renamed only once complete, so a task can safely
    fail or run twice.
    """
    if not source_fs.get_file_info(source).is_file:
        return None
    target_dir = posixpath.dirname(target)
    digest = hashlib.sha256()
    temp_path = f"{target_dir}/_draft-{uuid.uuid4().hex}"
    target_fs.create_dir(target_dir)
    with source_fs.open_input_file(source) as reader, target_fs.open_output_stream(
        temp_path, None
    ) as writer:
        while chunk := reader.read(_CHUNK_BYTES):
            digest.update(chunk)
            writer.write(chunk)
    target_fs.move(temp_path, target)
    return digest.hexdigest()
