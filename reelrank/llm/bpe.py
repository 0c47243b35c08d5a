"""Byte-level BPE encoding and decoding with the tokenizers library, over Arrow batches.

Words repeat often, so each batch is split into pieces at boundaries that no token can span, and
each distinct piece is encoded only once.
"""

import base64
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, is_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from reelrank.llm.batches import (
    make_batch_udf,
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    lengths_to_offsets,
    range_sums,
    to_struct_array,
)
from reelrank.llm.expressions import text_or_empty
from reelrank.operators.tiles import expand_ranges

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Larger slices deduplicate better, as a smaller fraction of their pieces is distinct.
SLICE_BYTES = 4 * 2**20
_PIECES_PER_STRING = 1_000

# Bytes that map to themselves in a byte-level vocabulary: the visible Latin-1 characters.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
BYTE_TO_CHARACTER = {byte: byte for byte in _PRINTABLE_BYTES} | {
    byte: 256 + i for i, byte in enumerate(_NON_PRINTABLE_BYTES)
}
CHARACTER_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHARACTER.items()}


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer without special tokens, and a lookup table from token id to bytes."""

    tokenizer: Tokenizer
    token_bytes: pa.Array


def load_vocabulary(ranks_path: str | None = None) -> Vocabulary:
    """Load a file of base64-encoded tokens and their ranks, by default from ``TOKENIZER_DIR``.

    The file is only needed on the driver.
    """
    path = Path(ranks_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS))
    fields = (line.partition(b" ") for line in path.read_bytes().splitlines() if line)
    ranks = {
        base64.b64decode(token)
        .decode("latin-1")
        .translate(BYTE_TO_CHARACTER): int(rank)
        for token, _, rank in fields
    }
    splits = (_find_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get))
    merges = [parts for parts in splits if len(parts) == 2]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokens = (
        tokenizer.id_to_token(rank) or "" for rank in range(max(ranks.values()) + 1)
    )
    token_bytes = [
        token.translate(CHARACTER_TO_BYTE).encode("latin-1") for token in tokens
    ]
    return Vocabulary(tokenizer, pa.array(token_bytes, pa.large_binary()))


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    *,
    offsets: bool = True,
) -> DataFrame:
    """Add each text's token ``ids`` and, if ``offsets`` is true, their ``starts`` and ``ends``.

    Offsets are zero-based code point positions with exclusive ends. A token that covers part of a
    character spans the entire character. Strings that look like special tokens are encoded as
    ordinary text, and null or empty text has no tokens. All rows are preserved, including
    duplicates; existing columns with the output names are overwritten.
    """
    output_cols = ["ids", "starts", "ends"] if offsets else ["ids"]
    schema = ", ".join(f"{name} array<int>" for name in output_cols)
    encode_fn = partial(_encode, with_offsets=offsets)
    encoded = _make_vocabulary_udf(docs.sparkSession, vocabulary, encode_fn, schema)(
        text_or_empty(text_col)
    )
    return docs.withColumns({name: encoded[name] for name in output_cols})


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add token ``ids`` (as in ``encode``) and their ``decoded_bytes`` in a single pass.

    Null or empty text yields empty ids and bytes. A very long text is encoded in full by a single
    task. All rows are preserved, including duplicates; existing columns with these two names are
    overwritten and all others are passed through. Empty input produces an empty result.
    """

    def round_trip(texts: pa.Array, vocabulary: Vocabulary) -> pa.StructArray:
        ids = _encode(texts, vocabulary, with_offsets=False).field("ids")
        return to_struct_array(ids=ids, decoded_bytes=_decode(ids, vocabulary))

    schema = "ids array<int>, decoded_bytes binary"
    result = _make_vocabulary_udf(docs.sparkSession, vocabulary, round_trip, schema)(
        text_or_empty(text_col)
    )
    return docs.withColumns({name: result[name] for name in ("ids", "decoded_bytes")})


def token_count(
    spark: SparkSession, vocabulary: Vocabulary, text_col: str = "text"
) -> Column:
    """Count the tokens that ``encode`` would produce for a text column."""

    def count_tokens(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
        pieces, piece_offsets = _split_into_pieces(*to_byte_buffer(texts))
        _, id_offsets = _encode_pieces(pieces.dictionary, vocabulary)
        return pa.array(range_sums(np.diff(id_offsets)[pieces.indices], piece_offsets))

    return _make_vocabulary_udf(spark, vocabulary, count_tokens, "bigint")(
        text_or_empty(text_col)
    )


def decode(
    sequences: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids"
) -> DataFrame:
    """Add ``decoded_bytes``, ``decoded_text`` and ``is_whole`` for a column of token ids.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored.
    If a sequence is truncated mid-character, ``is_whole`` is false, the text has U+FFFD at that
    position, and the bytes can still be concatenated with those of the next sequence. Null and
    unknown ids decode to U+FFFD, and a null sequence is treated as empty. Existing columns with the
    output names are overwritten.
    """
    decoded = _make_vocabulary_udf(
        sequences.sparkSession, vocabulary, _decode, "binary"
    )(col(ids_col))
    return sequences.withColumn("decoded_bytes", decoded).withColumns(
        {
            "decoded_text": text_or_empty("decoded_bytes"),
            "is_whole": is_valid_utf8(col("decoded_bytes").cast("string")),
        }
    )


def _find_last_merge(token: str, ranks: dict[str, int]) -> tuple[str, ...]:
    """Merge a token's bytes in rank order until two parts remain or no merge applies."""
    parts = list(token)
    while len(parts) > 2:
        pairs = enumerate(map("".join, pairwise(parts)))
        candidates = [(ranks[pair], i, pair) for i, pair in pairs if pair in ranks]
        if not candidates:
            break
        _, i, pair = min(candidates)
        parts[i : i + 2] = [pair]
    return tuple(parts)


def _make_vocabulary_udf(
    spark: SparkSession,
    vocabulary: Vocabulary,
    func: Callable[[pa.Array, Vocabulary], pa.Array],
    return_type: str,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``func`` with each slice and the broadcast vocabulary."""
    broadcast_vocab = spark.sparkContext.broadcast(
        (vocabulary.tokenizer, vocabulary.token_bytes)
    )
    return make_batch_udf(
        lambda values: func(values, Vocabulary(*broadcast_vocab.value)),
        return_type,
        SLICE_BYTES,
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces and line feeds known to follow a non-whitespace character.

    The pre-tokenizer regex always ends a match at these positions and never looks across them. The
    preceding character must be visible ASCII or in the range U+00C0 to U+07FF.
    """
    space_idx = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    prev = data[space_idx - 1]
    lead = data[space_idx - 2]
    is_safe = np.zeros(len(data) + 1, bool)
    is_safe[space_idx] = ((prev > 0x20) & (prev < 0x7F)) | (
        (lead >= 0xC3) & (lead <= 0xDF)
    )
    return is_safe


def _split_into_pieces(
    data: np.ndarray, text_offsets: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts at safe points, returning dictionary-encoded pieces and per-text offsets."""
    is_split = _find_safe_split_points(data)
    is_split[text_offsets] = True
    splits = np.flatnonzero(is_split)
    return to_binary_array(data, splits).dictionary_encode(), np.searchsorted(
        splits, text_offsets
    )


def _encode_pieces(
    pieces: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Encode pieces, returning a flat array of token ids and per-piece offsets into it."""
    data, offsets = to_byte_buffer(pieces)
    # The tokenizer is faster on longer strings, so concatenate pieces across safe split points.
    is_boundary = ~_find_safe_split_points(data)[offsets]
    is_boundary[::_PIECES_PER_STRING] = True
    strings = to_binary_array(data, offsets[is_boundary]).cast(pa.string()).to_pylist()
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoded = (
        vocabulary.tokenizer.encode_batch_fast([string])[0].ids for string in strings
    )
    ids = np.fromiter(chain.from_iterable(encoded), np.int32)
    return ids, np.searchsorted(_byte_offsets(ids, vocabulary), offsets)


def _byte_offsets(ids: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    return lengths_to_offsets(pc.binary_length(vocabulary.token_bytes).to_numpy()[ids])


def _encode(
    texts: pa.Array, vocabulary: Vocabulary, with_offsets: bool
) -> pa.StructArray:
    data, text_offsets = to_byte_buffer(texts)
    pieces, piece_offsets = _split_into_pieces(data, text_offsets)
    piece_ids, id_offsets = _encode_pieces(pieces.dictionary, vocabulary)
    n_ids = np.diff(id_offsets)[pieces.indices]
    ids = piece_ids[expand_ranges(id_offsets[pieces.indices], n_ids)]
    offsets = lengths_to_offsets(n_ids)[piece_offsets]
    columns = {"ids": ids}
    if with_offsets:
        char_offsets = lengths_to_offsets(data & 0xC0 != 0x80).astype(np.int32)
        byte_offsets = _byte_offsets(ids, vocabulary)
        text_starts = np.repeat(char_offsets[text_offsets[:-1]], np.diff(offsets))
        columns["starts"] = char_offsets[1:][byte_offsets[:-1]] - 1 - text_starts
        columns["ends"] = char_offsets[byte_offsets[1:]] - text_starts
    return to_struct_array(
        **{name: to_list_array(values, offsets) for name, values in columns.items()}
    )


def _decode(lists: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    unk_id = len(vocabulary.token_bytes)
    replacement = pa.array(["\ufffd"], pa.large_binary())
    token_bytes = pa.concat_arrays([vocabulary.token_bytes, replacement])
    ids = lists.flatten().fill_null(unk_id).to_numpy()
    data, offsets = to_byte_buffer(
        token_bytes.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids))
    )
    n_ids = pc.list_value_length(lists).fill_null(0).to_numpy()
    return to_binary_array(data, offsets[lengths_to_offsets(n_ids)])
