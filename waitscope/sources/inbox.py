"""A batch and streaming Spark data source for a folder of delivered files.

Spark's built-in file sources skip empty files and names that start with `_` or `.`, so such a
delivery would never be audited. This source returns a row for every file, regardless of age, size
or name. It skips, and logs, only Hadoop marker files and temp files named
`_upload-<32 hex digits>`: write a file under such a name, and rename it once it is complete.

The folder is listed once per query or trigger, and the files are split into partitions of roughly
equal size. The stream offset is a batch count. A ledger (metadata log) records the files in each
batch, so a restart replays exactly the same files. A file counts as new if its name, size or
modification time has changed.

Options: `path` and `ledger` are PyArrow URIs, `least_tasks` is the minimum number of partitions,
and `files_per_batch` is the maximum number of files per micro-batch.
"""

import json
import logging
import re
import uuid
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

FORMAT = "workbook_inbox"
FILE_IDENTITY_COLUMNS = {"name": "string", "size": "bigint", "modified_ns": "bigint"}
SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "size": pa.int64(),
        "modified_ns": pa.int64(),
        "file_bytes": pa.binary(),
    }
)

# Decoding a file costs far more than opening it, so keep partitions small and evenly sized.
TASK_BYTES = 16 * 1024 * 1024

_IGNORED_FILE_PATTERN = re.compile(r"_upload-[0-9a-f]{32}|_SUCCESS")

FileIdentity = tuple[str, int, int]
"""A file's values for `FILE_IDENTITY_COLUMNS`."""


def new_temp_file_name() -> str:
    """Generate a temp file name that is ignored when listing deliveries."""
    return f"_upload-{uuid.uuid4().hex}"


def list_deliveries(uri: str) -> list[FileIdentity]:
    """List the delivered files in a folder, oldest first. `uri` may also point to a single file."""
    fs, path = FileSystem.from_uri(uri)
    path_info = fs.get_file_info(path)
    entries = [path_info] if path_info.is_file else fs.get_file_info(FileSelector(path))
    by_name = {entry.base_name: entry for entry in entries if entry.is_file}
    skipped = {*filter(_IGNORED_FILE_PATTERN.fullmatch, by_name)} | by_name.keys() & {
        f".{n}.crc" for n in by_name
    }
    if skipped:
        message = "Skipped %d drafts and markers in %s, such as %s"
        logging.getLogger(__name__).warning(message, len(skipped), uri, max(skipped))
    files = (
        (name, by_name[name].size, by_name[name].mtime_ns)
        for name in by_name.keys() - skipped
    )
    return sorted(files, key=lambda file: (file[2], file[0]))


def read_files(uri: str, files: Iterable[FileIdentity]) -> Iterator[pa.RecordBatch]:
    """Read the given files into record batches of bounded size, with one row per file."""
    fs, path = FileSystem.from_uri(uri)
    folder = path.rpartition("/")[0] if fs.get_file_info(path).is_file else path
    rows, buffered_bytes = [], 0
    for file in files:
        with fs.open_input_file(f"{folder}/{file[0]}") as stream:
            rows.append((*file, stream.read()))
        buffered_bytes += file[1]
        if buffered_bytes > TASK_BYTES:
            yield _to_record_batch(rows)
            rows, buffered_bytes = [], 0
    if rows:
        yield _to_record_batch(rows)


class InboxSource(DataSource):
    """The Python data source registered under the name `FORMAT`."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> StructType:
        return from_arrow_schema(SCHEMA)

    def reader(self, schema: StructType) -> DataSourceReader:
        return _BatchReader(dict(self.options))

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _StreamReader(dict(self.options))


@dataclass
class _Reader:
    options: dict[str, str]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return read_files(self.options["path"], partition.value)

    def _dealt(self, files: list[FileIdentity]) -> list[InputPartition]:
        by_size = sorted(files, key=lambda file: -file[1])
        target_tasks = sum(file[1] for file in files) // TASK_BYTES
        num_tasks = max(
            1,
            min(len(files), max(target_tasks, int(self.options.get("least_tasks", 1)))),
        )
        return [InputPartition(by_size[i::num_tasks]) for i in range(num_tasks)]


class _BatchReader(_Reader, DataSourceReader):
    def partitions(self) -> list[InputPartition]:
        return self._dealt(list_deliveries(self.options["path"]))


class _StreamReader(_Reader, DataSourceStreamReader):
    @cached_property
    def _ledger(self) -> "_Ledger":
        return _Ledger(self.options["ledger"])

    @cached_property
    def _backlog(self) -> deque[FileIdentity]:
        return deque()

    def initialOffset(self) -> dict:
        return {"batches": 0}

    def latestOffset(self) -> dict:
        """Add a batch if files are pending. The folder is listed only when the backlog is empty."""
        ledger, backlog = self._ledger, self._backlog
        if not backlog:
            backlog += (
                f for f in list_deliveries(self.options["path"]) if f not in ledger.seen
            )
        if batch_size := min(len(backlog), int(self.options["files_per_batch"])):
            ledger.append([backlog.popleft() for _ in range(batch_size)])
        return {"batches": ledger.batches}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return self._dealt(self._ledger.files(start["batches"], end["batches"]))


class _Ledger:
    """A metadata log of the files in each micro-batch, stored as one JSON file per batch."""

    def __init__(self, uri: str):
        self._files, self._folder = FileSystem.from_uri(uri)
        self._files.create_dir(self._folder)
        entries = self._files.get_file_info(FileSelector(self._folder))
        self.batches = sum(entry.extension == "json" for entry in entries)
        self.seen = set(self.files(0, self.batches))

    def files(self, start: int, end: int) -> list[FileIdentity]:
        files = []
        for batch_id in range(start, end):
            with self._files.open_input_file(
                f"{self._folder}/{batch_id:012d}.json"
            ) as stream:
                files += map(tuple, json.loads(stream.read()))
        return files

    def append(self, files: list[FileIdentity]) -> None:
        temp_path = f"{self._folder}/{new_temp_file_name()}"
        with self._files.open_output_stream(temp_path) as stream:
            stream.write(json.dumps(files).encode())
        self._files.move(temp_path, f"{self._folder}/{self.batches:012d}.json")
        self.batches += 1
        self.seen.update(files)


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(SCHEMA)))
