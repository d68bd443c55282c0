"""Binary storage for token ids, with each document compressed separately using a shared dictionary.

Directory layout:

    dictionary.zdict    a zstandard dictionary, trained on the token ids of sampled documents
    frames/<name>.bin   a header, then one zstandard frame per document, by ascending doc_id
    index/              Parquet: the shard, byte offset, length and token count of each document
    shards/             Parquet: the shard order, each shard's starting token offset, and the
                        dictionary's SHA-256

The header contains a magic number, the id width (two or four bytes, little-endian) and the
dictionary's SHA-256. The dictionary lets even short documents compress well individually, so each
can be fetched with a single range read. It is trained on at most `SAMPLE_DOCUMENTS` short texts,
supplemented with prefixes of long texts if needed. If the sample is too small for training, it is
used as a raw dictionary and a warning is logged. The sample never affects the ids, and texts are
never truncated in storage.

Each task attempt writes uniquely named shards, and only those in the committed index are read, so
failed or retried tasks are safe. `shards/` is written last and marks the store as complete.

A null text is treated as empty and stored as just the end id. Duplicate rows are all stored; rows
sharing an id are ordered by text, and null ids sort first. Empty input produces an empty store.
"""

import hashlib
import json
import logging
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    left,
    lit,
    octet_length,
    spark_partition_id,
)
from tokenizers import Tokenizer

from waitscope.llm.batches import (
    CACHE_SLICE_BYTES,
    SLICE_BYTES,
    WordEncodingCache,
    to_binary_array,
    to_list_array,
    flatten_bytes,
    list_offsets,
    cache_per_worker,
    python_values,
    slice_by_weight,
    split_text_batches,
)
from waitscope.llm.columns import bounded_sample, doc_id, text_or_empty
from waitscope.sources.files import Folder

DICTIONARY_BYTES = 64 * 1024
COMPRESSION_LEVEL = 3

# Maximum document count and text size for the dictionary training sample. The dictionary has
# little effect on longer documents and never changes the stored ids.
SAMPLE_DOCUMENTS = 1000
SAMPLE_TEXT_BYTES = 8192
_PREFIX_CHARS = SAMPLE_TEXT_BYTES // 4

# Separator for encoding many words in one tokenizer call; it rarely occurs in real text.
_SEPARATOR = " \x01 "
_MAGIC = b"WSTOKEN1"
_HEADER_FORMAT = "<8sB32s"
_INDEX_SCHEMA = (
    "doc_id bigint, part int, shard string, offset bigint, length bigint, "
    "start_in_shard bigint, n_tokens bigint"
)
_SHARDS_SCHEMA = "shard string, part int, n_docs bigint, shard_start bigint, dictionary_sha256 string"


@dataclass(frozen=True)
class TokenStore:
    """A token store in a folder that executors can access through PyArrow."""

    spark: SparkSession
    folder: str

    def index(self) -> DataFrame:
        """Return each document's file location and its global token offset, `start`."""
        documents = self.spark.read.schema(_INDEX_SCHEMA).parquet(
            f"{self.folder}/index"
        )
        shards = self.spark.read.schema(_SHARDS_SCHEMA).parquet(f"{self.folder}/shards")
        return documents.join(shards, "shard").selectExpr(
            "doc_id",
            "shard_start + start_in_shard AS start",
            "n_tokens",
            "shard",
            "offset",
            "length",
        )

    def read(
        self, entries: DataFrame | None = None, *, packed: bool = False
    ) -> DataFrame:
        """Read `doc_id`, `start` and `ids` for the given rows of `index()`, or all by default.

        `ids` is an array or, if `packed` is set, a binary of little-endian 32-bit integers.
        Reading fails if a frame is corrupt or a shard was written with a different dictionary.
        """
        uri = Folder(self.spark, self.folder).arrow_uri
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return (
            (self.index() if entries is None else entries)
            .repartitionByRange(num_partitions, "start")
            .sortWithinPartitions("start")
            .mapInArrow(
                lambda batches: _read_frames(batches, uri, packed),
                f"doc_id bigint, start bigint, ids {'binary' if packed else 'array<int>'}",
            )
        )


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    by_word: bool = False,
) -> TokenStore:
    """Tokenize full texts with a `tokenizers` file, append `end_id`, and write them to `folder`.

    Set `by_word` if the tokenizer splits on whitespace and discards it. Each distinct word is
    then encoded once, which gives the same ids several times faster. Raises `FileExistsError`
    if `folder` already contains a store.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if target.has("dictionary.zdict"):
        raise FileExistsError(f"{folder} already holds a token store")
    model_file = Path(tokenizer_path).read_bytes()
    get_encoder = cache_per_worker(
        spark, lambda model_bytes: _Encoder(model_bytes, end_id, by_word), model_file
    )
    texts = docs.select(doc_id(), text_or_empty())
    dictionary = _train_dictionary(texts, _Encoder(model_file, end_id, by_word))

    uri = target.arrow_uri
    Folder(spark, target.path("frames")).create()
    fs, root = FileSystem.from_uri(uri)
    with fs.open_output_stream(f"{root}/dictionary.zdict", compression=None) as stream:
        stream.write(dictionary)

    sorted_texts = (
        texts.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("part", spark_partition_id())
    )
    index = sorted_texts.mapInArrow(
        lambda batches: _write_shard(batches, uri, get_encoder(), dictionary),
        _INDEX_SCHEMA,
    )
    index.write.parquet(target.path("index"))

    # An unpartitioned window is safe here because there is only one row per shard.
    shard_start = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    shards = (
        spark.read.schema(_INDEX_SCHEMA)
        .parquet(target.path("index"))
        .groupBy("shard", "part")
        .agg(count("*").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
        .select("shard", "part", "n_docs", shard_start.alias("shard_start"))
        .withColumn("dictionary_sha256", lit(hashlib.sha256(dictionary).hexdigest()))
    )
    shards.write.parquet(target.path("shards"))
    return TokenStore(spark, folder)


class _Encoder:
    """Serializes texts as token id arrays, using the smallest id width that fits the vocabulary."""

    def __init__(self, model_file: bytes, end_id: int, by_word: bool):
        config = json.loads(model_file) | {"truncation": None, "padding": None}
        self._tokenizer = Tokenizer.from_str(json.dumps(config))
        self.id_bytes = (
            2 if max(end_id, *self._tokenizer.get_vocab().values()) < 2**16 else 4
        )
        self._end = end_id.to_bytes(self.id_bytes, "little")
        self._divider_ids = self._ids(_SEPARATOR)
        self._memo = WordEncodingCache(self._serialize_words) if by_word else None

    def encode(self, texts: pa.Array) -> list[bytes]:
        if self._memo:
            payloads = python_values(
                self._memo.encode(pc.ascii_split_whitespace(texts))
            )
        else:
            payloads = (self._ids(text).tobytes() for text in python_values(texts))
        return [payload + self._end for payload in payloads]

    def _ids(self, text: str) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, f"<u{self.id_bytes}")

    def _serialize_words(self, words: list[str]) -> pa.BinaryArray:
        """Encode words in batches split on the separator, or individually if a word collides with it."""
        arrays = [pa.array([], pa.binary())]
        for batch in batched(words, 256):
            ids = self._ids(_SEPARATOR.join([*batch, ""]))
            is_separator = np.isin(ids, self._divider_ids)
            if np.count_nonzero(is_separator) == len(batch):
                ends = np.flatnonzero(is_separator) - np.arange(len(batch))
                arrays.append(
                    to_binary_array(
                        ids[~is_separator], np.append(0, ends) * self.id_bytes
                    )
                )
            else:
                arrays.append(pa.array([self._ids(word).tobytes() for word in batch]))
        return pa.concat_arrays(arrays)


def _train_dictionary(texts: DataFrame, encoder: _Encoder) -> bytes:
    is_short = octet_length("text") <= SAMPLE_TEXT_BYTES
    short_texts = bounded_sample(texts.filter(is_short), "doc_id", SAMPLE_DOCUMENTS)
    sample = short_texts.to_batches()
    if 2 * len(short_texts) < SAMPLE_DOCUMENTS:
        prefixes = texts.filter(~is_short).withColumn(
            "text", left("text", lit(_PREFIX_CHARS))
        )
        sample += bounded_sample(
            prefixes, "doc_id", SAMPLE_DOCUMENTS - len(short_texts)
        ).to_batches()
    slices = split_text_batches(sample)
    arrays = [array for batch in slices for array in encoder.encode(batch["text"])]
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, arrays, k=256, d=6, level=COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        logging.getLogger(__name__).warning(
            "%d texts only make a raw dictionary", len(arrays)
        )
        return b"".join(arrays)[-DICTIONARY_BYTES:]
    return dictionary.as_bytes()


def _write_shard(
    batches: Iterator[pa.RecordBatch], uri: str, encoder: _Encoder, dictionary: bytes
) -> Iterator[pa.RecordBatch]:
    """Write one sorted partition as a shard and yield its index rows."""
    slices = split_text_batches(batches, CACHE_SLICE_BYTES)
    if (batch := next(slices, None)) is None:
        return
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    fs, root = FileSystem.from_uri(uri)
    shard = f"{batch['part'][0].as_py():07d}-{uuid.uuid4().hex}.bin"
    token_offset = 0
    with fs.open_output_stream(f"{root}/frames/{shard}", compression=None) as stream:
        digest = hashlib.sha256(dictionary).digest()
        stream.write(struct.pack(_HEADER_FORMAT, _MAGIC, encoder.id_bytes, digest))
        while batch is not None:
            arrays = encoder.encode(batch["text"])
            frames = [compressor.compress(array) for array in arrays]
            lengths = np.array([len(frame) for frame in frames])
            n_tokens = np.array([len(array) // encoder.id_bytes for array in arrays])
            entries = {
                "doc_id": batch["doc_id"],
                "part": batch["part"],
                "shard": pa.repeat(shard, len(batch)),
                "offset": stream.tell() + list_offsets(lengths)[:-1],
                "length": lengths,
                "start_in_shard": token_offset + list_offsets(n_tokens)[:-1],
                "n_tokens": n_tokens,
            }
            stream.write(b"".join(frames))
            token_offset += n_tokens.sum()
            yield pa.record_batch(entries)
            batch = next(slices, None)


def _read_frames(
    batches: Iterator[pa.RecordBatch], uri: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    with fs.open_input_file(f"{root}/dictionary.zdict") as stream:
        dictionary = stream.read()
    expected_header = (_MAGIC, hashlib.sha256(dictionary).digest())
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    for entries in _group_contiguous_entries(batches):
        shard, offsets = entries["shard"][0].as_py(), list_offsets(
            entries["length"].to_numpy()
        )
        with fs.open_input_file(f"{root}/frames/{shard}") as stream:
            magic, id_bytes, digest = struct.unpack(
                _HEADER_FORMAT, stream.read(struct.calcsize(_HEADER_FORMAT))
            )
            frames = stream.read_at(offsets[-1], entries["offset"][0].as_py())
        if (magic, digest) != expected_header:
            raise ValueError(
                f"Shard {shard} was not written with this store's dictionary"
            )
        arrays = (
            decompressor.decompress(frames[start:end])
            for start, end in zip(offsets, offsets[1:])
        )
        ids = pa.array(
            [
                np.frombuffer(array, f"<u{id_bytes}").astype("<u4").tobytes()
                for array in arrays
            ]
        )
        if not packed:
            data, lengths = flatten_bytes(ids)
            ids = to_list_array(data.view("<i4"), lengths // 4)
        yield entries.select(["doc_id", "start"]).append_column("ids", ids)


def _group_contiguous_entries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Group index rows with contiguous frames so that each group needs only one range read."""
    for batch in batches:
        shards = batch["shard"].dictionary_encode().indices.to_numpy()
        offsets = batch["offset"].to_numpy()
        lengths = batch["length"].to_numpy()
        is_gap = (np.diff(shards) != 0) | (np.diff(offsets) != lengths[:-1])
        bounds = [0, *(np.flatnonzero(is_gap) + 1), len(batch)]
        for start, stop in zip(bounds, bounds[1:]):
            for chunk in slice_by_weight(lengths[start:stop], SLICE_BYTES):
                yield batch[start:stop][chunk]
