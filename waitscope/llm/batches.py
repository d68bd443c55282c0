"""Executor-side helpers for processing Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Approximate amount of text a task processes at a time, regardless of Spark's batch size.
SLICE_BYTES = 2 * 1024 * 1024
# A `WordEncodingCache` is scanned once per slice, so larger slices amortize the lookup cost.
CACHE_SLICE_BYTES = 5 * 1024 * 1024

Built = TypeVar("Built")


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight is at most `max_weight`, or single elements."""
    cumulative_weights = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(cumulative_weights):
        cutoff = cumulative_weights[start] - weights[start] + max_weight
        stop = max(
            start + 1, int(np.searchsorted(cumulative_weights, cutoff, side="right"))
        )
        yield slice(start, stop)
        start = stop


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `max_bytes` of `text`, which must not be null."""
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def list_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the total number of values."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(list_offsets(lengths), pa.int32()), values)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and each value's length."""
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    )
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the bytes between consecutive `offsets`, without copying `data`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def python_values(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list; several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def cache_per_worker(
    spark: SparkSession, factory: Callable[[bytes], Built], model_file: bytes
) -> Callable[[], Built]:
    """Broadcast a tokenizer file and return a getter that caches `factory(model_file)` per worker.

    A Python worker retains broadcast values across the tasks of a job, so the instance and its
    caches are reused. A new worker builds its own instance on first use.
    """
    broadcast_state = spark.sparkContext.broadcast({"file": model_file})

    def get_or_create() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(state["file"])
        return state["built"]

    return get_or_create


class WordEncodingCache:
    """Encodes texts word by word, caching up to `capacity` bytes of words and their encodings."""

    def __init__(
        self, encode_words: Callable[[list], pa.BinaryArray], capacity: int = 48_000_000
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._known = pa.schema(
            {"word": pa.binary(), "encoding": pa.binary()}
        ).empty_table()

    def encode(self, texts: pa.ListArray) -> pa.BinaryArray:
        """Return the concatenated word encodings for each list of words."""
        words = texts.flatten().dictionary_encode()
        encodings = self._encodings(words.dictionary).take(words.indices)
        return pc.binary_join(
            to_list_array(encodings, texts.value_lengths().to_numpy()), b""
        )

    def _encodings(self, distinct_words: pa.Array) -> pa.BinaryArray:
        word_bytes = distinct_words.cast(pa.binary())
        match_indices = pc.index_in(self._known["word"], word_bytes)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        cached_encodings = self._known["encoding"].filter(match_indices.is_valid())
        new_encodings = self._encode_words(
            python_values(distinct_words.take(miss_indices))
        )

        new_entries = pa.table(
            {"word": word_bytes.take(miss_indices), "encoding": new_encodings}
        )
        self._known = pa.concat_tables([self._known, new_entries])
        while self._known.nbytes > self._capacity:
            # Evict the newest entries, since words seen early tend to be the frequent ones.
            self._known = self._known.take(np.arange(len(self._known) * 2 // 3))
        encodings = pa.concat_arrays([*cached_encodings.chunks, new_encodings])
        return encodings.take(np.argsort(np.concatenate([hit_indices, miss_indices])))
