"""Tests for token hashing against a Python reference, batching and array aggregation."""

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from termjury.llm.batches import (
    BATCH_BYTES,
    portions,
    sum_arrays,
    select_texts,
    rebatch_by_group,
)
from termjury.llm.words import tokenize_alphanumeric, shingles, tokenize_whitespace

TEXTS = st.lists(st.none() | st.text("abAB1 \n\x00.é’—漢", max_size=40), max_size=6)


def assert_one_hash_per_item(hashes, expected):
    assert hashes.sizes.tolist() == [len(items) for items in expected]
    items = [item for text in expected for item in text]
    assert (
        len(set(zip(items, hashes.values)))
        == len(set(items))
        == len(set(hashes.values))
    )


@settings(deadline=None)
@given(TEXTS)
def test_tokenize_whitespace_splits_on_ascii_whitespace(texts):
    expected = [(text or "").encode().split() for text in texts]
    assert_one_hash_per_item(tokenize_whitespace(pa.array(["x", *texts])[1:]), expected)


@settings(deadline=None)
@given(TEXTS)
def test_tokenize_alphanumeric_ignores_case_and_punctuation(texts):
    expected = [regex.findall(r"[\p{L}\p{N}]+", (text or "").lower()) for text in texts]
    assert_one_hash_per_item(
        tokenize_alphanumeric(pa.array(texts, pa.string())), expected
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingles_do_not_cross_document_boundaries(texts, width):
    words = [(text or "").encode().split() for text in texts]
    expected = [
        [tuple(w[i : i + width]) for i in range(max(len(w) - width, 0) + 1)]
        for w in words
    ]
    assert_one_hash_per_item(
        shingles(tokenize_whitespace(pa.array(texts, pa.string())), width), expected
    )


def test_batch_splitting_preserves_rows_and_limits_size():
    batch = pa.record_batch({"text": ["x" * 100] * 50 + ["y" * 5_000, None]})
    chunks = list(portions([batch, batch[:0]], size=1_000))
    assert pa.concat_batches(chunks) == batch
    assert max(map(len, chunks)) <= 7


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def get_batch_sizes(batches):
        yield pa.record_batch({"size": [batch.nbytes for batch in batches]})

    docs_df = spark.range(200, numPartitions=1).selectExpr(
        "id AS doc_id", "space(100000) AS text"
    )
    assert (
        max(
            select_texts(docs_df).mapInArrow(get_batch_sizes, "size long").collect()
        ).size
        < 1.1 * BATCH_BYTES
    )


def test_groups_are_never_split_between_batches():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 1, 2], [2], [2, 3], [4])]
    rebatched_keys = [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, ["key"])
    ]
    assert rebatched_keys == [[1, 1], [2, 2, 2], [3], [4]]


def test_sums_arrays_across_partitions(spark):
    def compute_histogram(batches):
        ids = np.concatenate([batch["id"] for batch in batches])
        return np.bincount(ids % 5_000, minlength=5_000)

    assert (
        sum_arrays(spark.range(0, 15_000, 1, 7), compute_histogram, (50, 100)) == 3
    ).all()
    assert not sum_arrays(spark.range(0), compute_histogram, (50, 100)).any()
