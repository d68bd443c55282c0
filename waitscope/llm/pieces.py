"""SentencePiece encoding and decoding of a corpus, without a shuffle.

Every path through the transducer crosses the boundaries that no piece can span, such as the start
of a word. Texts are split at those boundaries, and the shortest-path search runs once per distinct
segment. The token ids match those of the SentencePiece library.

Null or empty text encodes to no ids, and null or empty ids decode to an empty string. Rows are
processed independently, so duplicate rows and null ids pass through, and empty input gives empty
output. Decoding is lossless, except that U+2581 decodes to a space, as it does in SentencePiece,
and that some models collapse spaces. Long texts are never truncated; a segment that cannot be
split needs about 110 bytes of task memory per character.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from waitscope.llm.batches import (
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
from waitscope.llm.columns import doc_id, text_or_empty
from waitscope.llm.piece_model import (
    BYTE,
    NORMAL,
    UNKNOWN,
    Piece,
    PieceModel,
    parse_model,
)
from waitscope.llm.piece_transducer import SPACE, TEXT_START, PieceTransducer

# The text that SentencePiece emits for the unknown token id.
_UNKNOWN_TEXT = " ⁇ "


def encode(
    docs: DataFrame, model_path: str, *passthrough_cols: str, verify: bool = False
) -> DataFrame:
    """Tokenize each document and return `doc_id`, `ids` and the `passthrough_cols`.

    With `verify`, the same task also decodes the ids and adds the `decoded` text and a
    `round_trip` flag that is true if it equals the input.
    """
    model_file = _read_validated_model(model_path)
    encoder = cache_per_worker(docs.sparkSession, _Encoder, model_file)
    decoder = cache_per_worker(docs.sparkSession, _Decoder, model_file)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            columns = {
                "doc_id": batch["doc_id"],
                "ids": encoder().encode(batch["text"]),
            }
            if verify:
                columns["decoded"] = decoder().decode(columns["ids"])
                columns["round_trip"] = pc.equal(columns["decoded"], batch["text"])
            yield pa.record_batch(
                columns | {name: batch[name] for name in passthrough_cols}
            )

    schema = (
        "doc_id bigint, ids array<int>"
        + ", decoded string, round_trip boolean" * verify
    )
    schema += "".join(
        f", {name} {dtype}" for name, dtype in docs.select(*passthrough_cols).dtypes
    )
    return docs.select(doc_id(), text_or_empty(), *passthrough_cols).mapInArrow(
        encode_partition, schema
    )


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode `ids` into a `text` column, replacing any existing one.

    Control ids produce no output. Null and out-of-vocabulary ids are treated as the unknown id.
    Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    decoder = cache_per_worker(
        encoded.sparkSession, _Decoder, _read_validated_model(model_path)
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_weight(
                _list_lengths(batch["ids"]), SLICE_BYTES // 4
            ):
                yield batch[row_slice].append_column(
                    "text", decoder().decode(batch["ids"][row_slice])
                )

    input_df = encoded.drop("text")
    return input_df.mapInArrow(
        decode_partition, input_df.withColumn("text", lit("")).schema
    )


def _read_validated_model(path: str) -> bytes:
    model_file = Path(path).read_bytes()
    parse_model(model_file)
    return model_file


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


class _Encoder:
    def __init__(self, model_file: bytes):
        model = parse_model(model_file)
        transducer = PieceTransducer(model)
        self._memo = WordEncodingCache(
            lambda segments: pa.array(transducer.encode(segments), pa.binary())
        )
        self._separable = _build_split_table(model).ravel()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, lengths = flatten_bytes(self._memo.encode(self._segments(texts)))
        return to_list_array(data.view("<i4"), lengths // 4)

    def _segments(self, texts: pa.Array) -> pa.ListArray:
        prefixed = pc.binary_join_element_wise(TEXT_START, texts.cast(pa.binary()), b"")
        data, lengths = flatten_bytes(prefixed)
        text_offsets = list_offsets(lengths)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_list_array(
            to_binary_array(data, boundaries),
            np.diff(np.searchsorted(boundaries, text_offsets)),
        )


def _build_split_table(model: PieceModel) -> np.ndarray:
    """Build a lookup table of byte pairs between which text can be split without changing its ids."""
    can_split = np.ones((256, 256), bool)
    space = SPACE.encode()
    for piece in model.pieces:
        if piece.kind == NORMAL:
            piece_bytes = list(piece.text.encode())
            can_split[piece_bytes[:-1], piece_bytes[1:]] = False
    can_split[:, ord(" ")] = can_split[:, space[0]]
    # Never split inside a UTF-8 character, or where the normalizer's state depends on earlier input.
    can_split[:, 0x80:0xC0] = False
    can_split[[ord(" "), space[-1], TEXT_START[0]], :] = False
    return can_split


class _Decoder:
    """The inverse transducer. It is deterministic, so decoding is a table lookup per id."""

    def __init__(self, model_file: bytes):
        model = parse_model(model_file)
        pieces = [*model.pieces, Piece("", 0.0, UNKNOWN)]
        surface_forms = [_piece_to_bytes(piece) for piece in pieces]
        strip_leading_space = model.dummy_prefix or model.collapse_spaces
        initial_forms = [
            (
                form.removeprefix(b" ")
                if strip_leading_space and piece.kind == NORMAL
                else form
            )
            for piece, form in zip(pieces, surface_forms, strict=True)
        ]
        self._unknown = len(model.pieces)
        self._is_visible = np.array([bool(form) for form in surface_forms])
        self._spellings = pa.array(surface_forms + initial_forms, pa.binary())

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        lengths = _list_lengths(id_lists)
        ids = np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        # The first non-empty piece of each text uses its initial form, which omits the dummy prefix.
        offsets = list_offsets(lengths)
        visible_indices = np.append(np.flatnonzero(self._is_visible[ids]), len(ids))
        first_visible = visible_indices[np.searchsorted(visible_indices, offsets[:-1])]
        ids[first_visible[first_visible < offsets[1:]]] += self._unknown + 1
        texts = pc.binary_join(to_list_array(self._spellings.take(ids), lengths), b"")
        return pa.array(
            [text.decode(errors="replace") for text in python_values(texts)]
        )


def _piece_to_bytes(piece: Piece) -> bytes:
    if piece.kind == BYTE:
        return bytes([int(piece.text[1:-1], 16)])
    text_by_kind = {NORMAL: piece.text.replace(SPACE, " "), UNKNOWN: _UNKNOWN_TEXT}
    return text_by_kind.get(piece.kind, "").encode()
