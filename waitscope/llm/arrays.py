"""Executor-side helpers for dictionary encoding, sequence hashing and integer compression."""

import string
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

# Token id that marks a break between words in the output of `dictionary_encode_words`.
BREAK_TOKEN_ID = 0

_UPPER = string.ascii_uppercase.encode()
_LOWER = string.ascii_lowercase.encode()
# 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E37_79B9_7F4A_7C15


def dictionary_encode_words(
    texts: Iterable[bytes], space_chars: bytes, break_chars: bytes = b"", gap: int = 1
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Tokenize UTF-8 texts and return the word dictionary and the concatenated indices into it.

    ASCII letters are lowercased. Words are delimited by `space_chars` and `break_chars`, one of
    which must include the line feed. Each break character is encoded as `BREAK_TOKEN_ID`, and
    `gap` break tokens are inserted before, between and after the texts.
    """
    replacements = _LOWER + b" " * len(space_chars) + b"\n" * len(break_chars)
    table = bytes.maketrans(_UPPER + space_chars + break_chars, replacements)
    joined = (b"\n" * gap).join([b"", *(text.translate(table) for text in texts), b""])
    padded = pa.array([joined.replace(b"\n", b" \n ")], pa.binary())
    words = pc.split_pattern(padded, b" ").flatten().dictionary_encode()
    # The text starts with an empty word and a break, so these are the first two dictionary entries.
    indices = words.indices.to_numpy()
    return words.dictionary[1:], indices[indices > 0] - 1


def hash_sequences(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Return an unsigned hash per sequence, given one array of 64-bit values per position."""
    state = np.uint64(_HASH_MULTIPLIER)
    for column in (*columns, np.uint64(0)):
        state = state ^ column.view(np.uint64)
        state *= np.uint64(_HASH_MULTIPLIER)
        state ^= state >> np.uint64(32)
    return state


def compress_ints(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress integers, so that unused high bytes take almost no space."""
    byte_planes = (
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    )
    return zstandard.compress(byte_planes.tobytes(), 1)


def decompress_ints(data: bytes, dtype: type = np.int64) -> np.ndarray:
    """Decompress the output of `compress_ints` into a flat array of its original `dtype`."""
    byte_planes = np.frombuffer(zstandard.decompress(data), np.uint8)
    return byte_planes.reshape(np.dtype(dtype).itemsize, -1).T.flatten().view(dtype)


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by `len(values)`."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)
