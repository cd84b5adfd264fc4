"""SentencePiece encoding and decoding of text columns using the tokenizers library.

The model file is parsed, rebuilt (see ``piece_model``) and broadcast. Parity with the sentencepiece
library is checked on edge-case texts before a job starts, and on a sample of the input while it
runs. Words are encoded in multithreaded batches and kept in a per-process LRU cache.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import normalizers

from shelfcast.llm.arrays import (
    to_list_array,
    to_string_array,
    list_offsets,
    lengths_to_offsets,
    owners,
    get_string_buffers,
)
from shelfcast.llm.frames import Columns, chunk_bounds, with_computed_columns
from shelfcast.llm.piece_model import SPACE_MARKER, PieceType, Piece, PieceModel
from shelfcast.sources import files

DEFAULT_MODEL = "piece_bpe_32k.model"

# Larger chunks contain more repeated words, so they benefit more from deduplication.
_CHUNK_BYTES = 2 << 20
_WORD_CACHE_SIZE = 300_000
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_SEQUENCE = 16
_BATCH_BYTES = 256 << 10

_PARITY_TEST_TEXTS = (
    "",
    " ",
    "Hello, world! It's 12.50 o'clock.",
    "  leading,   inner and trailing spaces" + " " * 37,
    "tabs\tand\nline\r\nbreaks",
    "Größe, niño, œuvre, Привет, 你好, こんにちは, 🙂",
    f"<s> </s> <unk> <0x41> a{SPACE_MARKER}marker",
)


class ParityError(RuntimeError):
    """Raised when the rebuilt tokenizer and the sentencepiece library produce different token ids."""


class PieceCodec:
    """Encodes and decodes Arrow arrays with a SentencePiece model."""

    def __init__(self, serialized: bytes) -> None:
        model = self._model = PieceModel.parse(serialized)
        self._segmenter = model.segmenter()
        self._by_word = model.keeps_words_apart
        self._character_map = (
            normalizers.Precompiled(model.character_map)
            if model.character_map
            else None
        )
        self._original = SentencePieceProcessor(model_proto=serialized)
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

        # Each piece has a second surface form for the start of the output, where its space marker is dropped.
        prefix = SPACE_MARKER if model.dummy_prefix or model.collapse_spaces else ""
        inner_surfaces = [self._surface(piece) for piece in model.pieces]
        leading_surfaces = [
            self._surface(piece._replace(text=piece.text.removeprefix(prefix)))
            for piece in model.pieces
        ]
        self._surfaces = pa.array(inner_surfaces + leading_surfaces, pa.binary())
        self._writes = np.array(
            [
                bool(surface)
                for surface in (
                    leading_surfaces if model.collapse_spaces else inner_surfaces
                )
            ]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids, preserving nulls."""
        data, offsets = get_string_buffers(self._normalise(texts))
        is_start = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_start[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        words = to_string_array(data, starts).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return to_list_array(
            ids.flatten(),
            list_offsets(ids)[np.searchsorted(starts, offsets)],
            texts.is_null(),
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text, preserving nulls."""
        vocab_size = len(self._writes)
        offsets = list_offsets(id_lists)
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._original.unk_id())
        emitted_counts = lengths_to_offsets(self._writes[ids])
        is_leading = (
            emitted_counts[:-1] == emitted_counts[offsets[:-1]][owners(offsets)]
        )
        data, piece_offsets = get_string_buffers(
            self._surfaces.take(ids + vocab_size * is_leading)
        )
        texts = to_string_array(data, piece_offsets[offsets])
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape")
                for text in texts.view(pa.binary()).to_pylist()
            )
            texts = pa.array([re.sub("[\udc80-\udcff]", "�", text) for text in escaped])
        return pc.if_else(id_lists.is_valid(), texts, None)

    def verify(self, texts: pa.Array, id_lists: pa.Array) -> None:
        """Raise ``ParityError`` unless the sentencepiece library encodes ``texts`` to the same token ids."""
        for text, ids in zip(texts.to_pylist(), id_lists.to_pylist()):
            if text is not None and self._original.encode(text) != ids:
                raise ParityError(
                    f"the sentencepiece library encodes this text differently: {text[:200]!r}"
                )

    def _normalise(self, texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        if self._character_map:
            texts = pa.array(
                map(self._character_map.normalize_str, texts.to_pylist()), pa.string()
            )
        if self._model.collapse_spaces:
            texts = pc.replace_substring_regex(
                pc.utf8_rtrim(pc.utf8_ltrim(texts, " "), f" {SPACE_MARKER}"), "  +", " "
            )
        if self._model.dummy_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")
            )
        return pc.replace_substring(texts, SPACE_MARKER, " ")

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words, encoding only cache misses and evicting least recently used entries."""
        cache_indices = (
            pc.index_in(words, self._known_words).fill_null(-1).to_numpy().copy()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known_words) + np.arange(
            len(cache_misses)
        )
        all_words = pa.concat_arrays([self._known_words, words.take(cache_misses)])
        all_ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(words.take(cache_misses))]
        )
        retained_indices = np.append(
            cache_indices, np.delete(np.arange(len(all_words)), cache_indices)
        )[:_WORD_CACHE_SIZE]
        retained_indices = retained_indices[
            pc.binary_length(all_words).to_numpy()[retained_indices]
            <= _MAX_CACHED_WORD_LENGTH
        ]
        self._known_words, self._known_ids = all_words.take(
            retained_indices
        ), all_ids.take(retained_indices)
        return all_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words packed into sequences, using a literal space after each word to delimit its token ids."""
        delimited_words = pc.binary_join_element_wise(
            pc.replace_substring(words, " ", SPACE_MARKER), "", " "
        )
        data, offsets = get_string_buffers(delimited_words)
        sequences = to_string_array(
            data, np.append(offsets[:-1:_WORDS_PER_SEQUENCE], offsets[-1])
        )
        batches = (
            sequences[bounds].to_pylist()
            for bounds in chunk_bounds(sequences, _BATCH_BYTES)
        )
        encodings = chain.from_iterable(map(self._segmenter.encode_batch_fast, batches))
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        delimiter_indices = np.flatnonzero(ids == len(self._model.pieces))
        return to_list_array(
            np.delete(ids, delimiter_indices),
            np.append(0, delimiter_indices - np.arange(len(delimiter_indices))),
        )

    def _surface(self, piece: Piece) -> bytes:
        match piece.kind:
            case PieceType.CONTROL:
                return b""
            case PieceType.UNKNOWN:
                return self._model.unknown_surface.encode()
            case PieceType.BYTE:
                return bytes.fromhex(piece.text[3:-1])
        return piece.text.replace(SPACE_MARKER, " ").encode()


def load_piece_model(spark: SparkSession, path: str | None = None) -> bytes:
    """Read a model file and verify that it can be rebuilt. Defaults to ``DEFAULT_MODEL`` in ``TOKENIZER_DIR``."""
    path = (
        path or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_MODEL}"
    )
    serialized = files.read_bytes(spark, path)
    codec = _get_codec(serialized)
    test_texts = pa.array(_PARITY_TEST_TEXTS)
    codec.verify(test_texts, codec.encode(test_texts))
    return serialized


def encode_texts(
    docs: DataFrame,
    model: bytes,
    text_col: str = "text",
    threads: int = 2,
    verify_every: int = 200,
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip``, which is true if the ids decode to the exact input text.

    Each task encodes on ``threads`` threads and checks one in ``verify_every`` texts against the sentencepiece
    library, raising ``ParityError`` on a mismatch. A null text yields null ids and an empty text an empty list;
    both have 0 tokens and pass the round-trip check. Duplicate rows get identical ids.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    ddl = "token_ids array<int>, n_tokens bigint, round_trip boolean"
    return with_computed_columns(
        docs,
        col(text_col),
        partial(_encode_chunk, broadcast_model, threads, verify_every),
        ddl,
        _CHUNK_BYTES,
    )


def decode_ids(df: DataFrame, model: bytes, ids_col: str = "token_ids") -> DataFrame:
    """Add the ``decoded`` text for each list of token ids: null for a null list, an empty string for an empty one.

    Control pieces produce no output. Null and out-of-vocabulary ids are treated as the unknown
    piece, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        df, col(ids_col), partial(_decode_chunk, broadcast_model), "decoded string"
    )


@lru_cache(maxsize=2)
def _get_codec(serialized: bytes) -> PieceCodec:
    """Return the codec for a model, cached per process."""
    return PieceCodec(serialized)


def _encode_chunk(
    model: Broadcast, threads: int, verify_every: int, texts: pa.Array
) -> Columns:
    # The tokenizers library reads this when starting its thread pool, which otherwise uses every CPU core.
    os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
    codec = _get_codec(model.value)
    ids = codec.encode(texts)
    codec.verify(texts[::verify_every], ids[::verify_every])
    return (
        ids,
        ids.value_lengths().fill_null(0),
        pc.equal(codec.decode(ids), texts).fill_null(True),
    )


def _decode_chunk(model: Broadcast, id_lists: pa.Array) -> Columns:
    return [_get_codec(model.value).decode(id_lists)]
