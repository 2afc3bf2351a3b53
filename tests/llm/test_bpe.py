"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import base64
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from termjury.llm import bpe
from termjury.llm.pretokenize import SPLIT_PATTERN, split_words
from tests.llm.corpus import edge_case_documents, table

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def load_encoders(name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return bpe.Vocabulary.load(path), reference


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.text(" '\nslre1.é\xa0\N{EM SPACE}\N{MICROBE}") | st.text(), min_size=1),
    st.sampled_from([SPLIT_PATTERN, SPLIT_PATTERN, r"\w+|\W"]),
)
def test_split_words_matches_regex_findall(texts, pattern):
    expected = [
        [word.encode() for word in regex.findall(pattern, text)] for text in texts
    ]
    assert split_words(pa.array(["x", *texts])[1:], pattern).to_pylist() == expected


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    vocabulary, reference = load_encoders(name)
    rng = random.Random(5)
    symbols = [
        *"aaeinst 'ZÉß漢😀09٣.-=\n\t\r\x0b\x1c\x85\xa0 ́‍",
        "'ll",
        "  ",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(symbols, k=rng.randint(1, 80))) for _ in range(400)]
    texts += [
        char * length
        for char in "a =\n1é"
        for length in (2, 3, 7, 128, 255, 256, 257, 999)
    ]
    texts += [
        "".join(rng.choices("etaoinshr", k=length)) for length in (256, 257, 20_000)
    ]
    rows = [*enumerate(texts), *edge_case_documents()]
    result = bpe.encode_and_decode(table(spark, rows), vocabulary).collect()
    assert len(result) == len(rows)
    for row in result:
        text = dict(rows)[row.doc_id] or ""
        assert row.token_ids == reference.encode_ordinary(text)
        assert row.decoded == text.encode()


def test_merges_leftmost_lowest_rank_pair_first(spark, monkeypatch):
    for limit_name in ("QUERY_ROWS", "REMEMBERED_WORDS", "TEXT_PORTION_BYTES"):
        monkeypatch.setattr(bpe, limit_name, 3)
    vocabulary = bpe.Vocabulary.of(
        BYTE_RANKS | {b"aa": 256, b"bc": 257, b"ab": 258, b"xyz": 259}
    )
    texts = ["aaa", "aaaaa", "abc", "xyz", "xyzz", "aaa,abc"]
    encoded = bpe.encode(
        table(spark, enumerate(texts), partitions=1), vocabulary
    ).orderBy("doc_id")
    assert [row.token_ids for row in encoded.collect()] == [
        [256, 97],
        [256, 256, 97],
        [97, 257],
        [259],
        [120, 121, 122, 122],
        [256, 97, 44, 97, 257],
    ]
    assert [
        row.decoded.decode() for row in bpe.decode(encoded, vocabulary).collect()
    ] == texts


def test_decode_handles_null_and_unknown_ids(spark):
    rows = [(1, None), (2, [104, None, 999, 255])]
    encoded = spark.createDataFrame(rows, "doc_id int, token_ids array<int>")
    decoded = bpe.decode(encoded, bpe.Vocabulary.of(BYTE_RANKS)).collect()
    assert sorted(decoded) == [(1, b""), (2, "h��".encode() + b"\xff")]


def test_handles_empty_input_and_rejects_incomplete_vocabulary(spark):
    assert (
        bpe.encode_and_decode(table(spark, []), bpe.Vocabulary.of(BYTE_RANKS)).collect()
        == []
    )
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary.of({b"a": 0})
