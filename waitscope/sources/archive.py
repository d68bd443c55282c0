"""Extract archived source files, stored as table rows, into a folder."""

import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, substr, try_url_decode, when

from waitscope.sources.files import Folder
from waitscope.sources.inbox import new_temp_file_name

# Names that a file system might hide or reject are percent-encoded and given this prefix.
_ENCODED_PREFIX = "%%"
_PORTABLE_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9 _().-]*[A-Za-z0-9]")


def unpack_archive(archive_df: DataFrame, output_dir: str) -> int:
    """Write each row's `file_bytes` as `source_file` on the executors and return the file count.

    Each file is written to a temporary path and then renamed, so a retried task or a streaming
    reader never sees a partial file.
    """
    output_folder = Folder(archive_df.sparkSession, output_dir)
    output_folder.create()
    uri = output_folder.arrow_uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(*batch.columns, strict=True):
                temp_path = f"{root}/{new_temp_file_name()}"
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(content.as_py())
                fs.move(temp_path, f"{root}/{_encode_file_name(name.as_py())}")
            yield batch.select(["source_file"])

    files_df = archive_df.select("source_file", "file_bytes")
    return files_df.mapInArrow(write_partition, "source_file string").count()


def decode_file_name(stored_name: Column) -> Column:
    """Decode a stored file name back to the original source file name."""
    decoded = try_url_decode(substr(stored_name, lit(len(_ENCODED_PREFIX) + 1)))
    return coalesce(when(stored_name.startswith(_ENCODED_PREFIX), decoded), stored_name)


def _encode_file_name(name: str) -> str:
    if _PORTABLE_NAME_PATTERN.fullmatch(name):
        return name
    return _ENCODED_PREFIX + quote(name, safe=" ()")
