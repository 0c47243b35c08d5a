"""Test BPE token ids against tiktoken, offsets against the tokenizer, and lossless round trips."""

import hashlib
import random

from reelrank.llm import bpe, queries
from tests.llm.support import (
    documents,
    independent_encoder,
    edge_case_documents,
    with_clashing_columns,
)
from tests.support import create_df, collect_sorted_rows, table

# Synthetic fragments whose combinations cover every boundary the split pattern distinguishes.
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2028\u2003\u3000",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    "'",
    "a",
]
FRAGMENTS += [
    "The",
    "é",
    "à",
    "ß",
    "Ж",
    "e\u0301",
    "日本",
    "\U0001f600",
    "12",
    "²",
    ".",
]
FRAGMENTS += ["<|endoftext|>"]


def generate_mixed_texts(n_texts):
    rng = random.Random(0)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 30))) for _ in range(n_texts)
    ]


def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary):
    rows = [*enumerate(generate_mixed_texts(3_000)), *edge_case_documents()]
    encoded_df = bpe.encode(with_clashing_columns(documents(spark, rows)), vocabulary)
    actual = bpe.decode(encoded_df, vocabulary).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert row.ids == independent_encoder().encode_ordinary(row.text or "")
        assert (row.decoded_text, row.is_whole, row.key) == (
            row.text or "",
            True,
            {"a": 1},
        )


def test_encoding_matches_tiktoken_across_code_points(spark, vocabulary):
    chars = [
        chr(code_point)
        for code_point in range(0x32400)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        " a".join(chars[start : start + 500]) for start in range(0, len(chars), 500)
    ]
    encoded_df = bpe.encode(
        documents(spark, enumerate(texts)), vocabulary, offsets=False
    )
    assert [ids for _, ids in collect_sorted_rows(encoded_df, "doc_id", "ids")] == [
        independent_encoder().encode_ordinary(text) for text in texts
    ]


def test_offsets_match_full_text_encoding(spark, vocabulary):
    for row in bpe.encode(
        documents(spark, enumerate(generate_mixed_texts(500))), vocabulary
    ).collect():
        assert (
            list(zip(row.starts, row.ends))
            == vocabulary.tokenizer.encode(row.text).offsets
        )


def test_character_split_across_sequences_is_flagged_and_recoverable(spark, vocabulary):
    ids = independent_encoder().encode_ordinary("a\U0001f600")
    split_df = create_df(
        spark, [(0, ids[:-1]), (1, ids[-1:])], "part int, ids array<int>"
    )
    first, second = bpe.decode(split_df, vocabulary).orderBy("part").collect()
    assert (first.decoded_text, first.is_whole, second.is_whole) == (
        "a\ufffd",
        False,
        False,
    )
    assert (first.decoded_bytes + second.decoded_bytes).decode() == "a\U0001f600"


def test_null_and_unknown_ids_decode_to_replacement_character(spark, vocabulary):
    rows = [(0, None), (1, []), (2, [64, None, -1, 10**6, 65])]
    decoded_df = bpe.decode(
        create_df(spark, rows, "id int, ids array<int>"), vocabulary
    )
    assert collect_sorted_rows(decoded_df, "id", "decoded_text") == [
        (0, ""),
        (1, ""),
        (2, "a\ufffd\ufffd\ufffdb"),
    ]


def test_sample_digests_match_reference(spark, sample):
    def compute_digests(text):
        ids = independent_encoder().encode_ordinary(text)
        contents = " ".join(map(str, ids)), text
        return len(ids), *(
            hashlib.sha256(content.encode()).hexdigest() for content in contents
        )

    expected = [
        (row.doc_id, *compute_digests(row.text))
        for row in table(sample, "documents").itertuples()
    ]
    assert collect_sorted_rows(queries.bpe_round_trip(spark, sample)) == sorted(
        expected
    )
