"""Encodes a text column to piece ids and decodes it back, each in a single pass without a shuffle."""

import re
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewatch.detectors.arrays import list_column
from quotewatch.functions.names import column
from quotewatch.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flat_bytes,
    concat_ranges,
)
from quotewatch.llm.frames import broadcast_model, text_or_empty, with_arrow_columns
from quotewatch.llm.pieces.backtracking import NO_SYMBOL, UNKNOWN_SYMBOL, Splitter
from quotewatch.llm.pieces.model import SPACE_MARK, PieceType, PieceModel

# Larger chunks contain more duplicate words, which are encoded only once per chunk.
ENCODED_CHUNK_BYTES = 2 << 20

ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode_pieces(
    docs: DataFrame, model: PieceModel, text_column: str = "text", decode: bool = False
) -> DataFrame:
    """Add an ``ids`` column with the piece ids of each full text, without BOS or EOS ids.

    A null or empty text gives an empty array. Out-of-vocabulary characters fall back to their UTF-8 bytes. With
    ``decode``, the same worker also adds the ``decode_pieces`` output, avoiding a second Python process per task.
    """
    text = F.replace(
        F.make_valid_utf8(text_or_empty(text_column)), F.lit(SPACE_MARK), F.lit(" ")
    )
    prefix = F.when(
        text_or_empty(text_column) != "", " " if model.dummy_prefix else ""
    ).otherwise("")
    encoder = broadcast_model(docs.sparkSession, Encoder(model))
    decoder = broadcast_model(docs.sparkSession, Decoder(model))

    def encode(texts: pa.Array) -> dict:
        ids = encoder.value(texts)
        return {"ids": ids, "decoded": decoder.value(ids)} if decode else {"ids": ids}

    schema = "ids array<int>, decoded string" if decode else "ids array<int>"
    return with_arrow_columns(
        docs, encode, schema, F.concat(prefix, text), chunk_size=ENCODED_CHUNK_BYTES
    )


def decode_pieces(
    df: DataFrame, model: PieceModel, ids_column: str = "ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text of each array of piece ids.

    A null or empty array gives an empty string. Control ids produce no output, null and out-of-vocabulary ids
    decode as the unknown piece, and each invalid UTF-8 byte becomes U+FFFD.
    """
    decoder = broadcast_model(df.sparkSession, Decoder(model))
    return with_arrow_columns(
        df,
        lambda ids: {"decoded": decoder.value(ids)},
        "decoded string",
        column(ids_column),
    )


class Encoder:
    """Encodes chunks of normalised texts, splitting each distinct word only once per chunk."""

    def __init__(self, model: PieceModel):
        self.ids = model.ids_of(PieceType.NORMAL)
        self.byte_ids = np.array(model.byte_ids(), np.int32)
        self.scores = {
            piece: model.scores[piece_id] for piece, piece_id in self.ids.items()
        }
        self.pieces_span_words = any(" " in piece.lstrip(" ") for piece in self.ids)

    @cached_property
    def splitter(self) -> Splitter:
        """The search tables, built lazily on each worker."""
        return Splitter(self.scores)

    @cached_property
    def id_of_symbol(self) -> np.ndarray:
        """The piece id of each symbol, or ``NO_SYMBOL`` for a character that needs byte fallback."""
        return np.array(
            [self.ids.get(symbol, NO_SYMBOL) for symbol in self.splitter.symbols],
            np.int32,
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = flat_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self.pieces_span_words:
            is_space = data == ord(" ")
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, text_offsets)), ids.values
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        separator = chr(
            np.argmax(self.splitter.of_character == UNKNOWN_SYMBOL)
        ).encode()
        data, byte_offsets = flat_bytes(
            pc.binary_join_element_wise(words.cast(pa.binary()), b"", separator)
        )
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        word_offsets = np.searchsorted(char_starts, byte_offsets)
        symbol_by_end = self.splitter.split(
            data.tobytes().decode(), word_offsets[:-1], word_offsets[1:] - 1
        )
        ends = np.flatnonzero(symbol_by_end != NO_SYMBOL)
        ids = self.id_of_symbol[symbol_by_end[ends]]
        last_char_starts = char_starts[ends - 1]
        is_byte_fallback = ids == NO_SYMBOL
        counts = np.where(is_byte_fallback, char_starts[ends] - last_char_starts, 1)
        ids = np.repeat(ids, counts)
        ids[ids == NO_SYMBOL] = self.byte_ids[
            data[
                concat_ranges(
                    last_char_starts[is_byte_fallback], counts[is_byte_fallback]
                )
            ]
        ]
        return list_column(
            ids,
            np.diff(lengths_to_offsets(counts)[np.searchsorted(ends, word_offsets)]),
        )


class Decoder:
    """Decodes chunks of id lists by looking up and concatenating the surface bytes of each id."""

    def __init__(self, model: PieceModel):
        special_surfaces = {
            PieceType.CONTROL: "",
            PieceType.UNKNOWN: model.unknown_surface,
        }
        surfaces = [
            special_surfaces.get(piece_type, piece).encode()
            for piece, piece_type in zip(model.pieces, model.kinds)
        ]
        for byte, piece_id in enumerate(model.byte_ids()):
            surfaces[piece_id] = bytes([byte])
        initial_surfaces = [
            (
                surface.removeprefix(b" ")
                if model.dummy_prefix and piece_type == PieceType.NORMAL
                else surface
            )
            for surface, piece_type in zip(surfaces, model.kinds)
        ]
        # The regular surface forms by id, followed by the variants used at the start of a text.
        self.surfaces = pa.array(surfaces + initial_surfaces, pa.large_binary())
        self.n_ids = len(surfaces)
        self.unknown_id = model.kinds.index(PieceType.UNKNOWN)
        self.is_control = np.tile(np.array(model.kinds) == PieceType.CONTROL, 2)

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ids = id_lists.flatten().fill_null(-1).to_numpy().astype(np.int64)
        ids[(ids < 0) | (ids >= self.n_ids)] = self.unknown_id
        non_control = np.flatnonzero(~self.is_control[ids])
        first_non_control = np.append(non_control, len(ids))[
            np.searchsorted(non_control, offsets[:-1])
        ]
        ids[first_non_control[first_non_control < offsets[1:]]] += self.n_ids
        if len(non_control) == len(ids):
            data, byte_offsets = flat_bytes(self.surfaces.take(ids))
            try:
                return binary_array(data, byte_offsets[offsets]).cast(pa.string())
            except pa.ArrowInvalid:
                pass
        return pa.array(
            [self._decode_with_care(row) for row in np.split(ids, offsets[1:-1])],
            pa.string(),
        )

    def _decode_with_care(self, ids: np.ndarray) -> str:
        """Decode one list on the slow path, handling invalid UTF-8 and control ids inside a multi-byte character."""
        runs = groupby(self.surfaces.take(ids).to_pylist(), key=bool)
        text = "".join(
            b"".join(run).decode(errors="surrogateescape") for _, run in runs
        )
        return ESCAPED_BYTE.sub("\N{REPLACEMENT CHARACTER}", text)
