"""Tests comparing fingerprint similarity estimates with exact Jaccard similarity."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, lit

from termjury.llm.fingerprints import Fingerprinter, as_hex
from tests.llm.corpus import edge_case_documents, table


@pytest.mark.parametrize(
    "minhash", [Fingerprinter(), Fingerprinter(1_024, 1), Fingerprinter(256, 8)]
)
def test_estimates_are_unbiased_for_sparse_and_full_bins(spark, minhash):
    rng, rows = random.Random(14), []
    for n_shingles, shift in [(3, 1), (30, 10), (30, 3), (3_000, 1_000), (600, 400)]:
        for _ in range(80):
            words = [f"w{rng.getrandbits(40)}" for _ in range(n_shingles + 4 + shift)]
            exact = (n_shingles - shift) / (n_shingles + shift)
            rows.append((" ".join(words[:-shift]), " ".join(words[shift:]), exact))
    error = minhash.likeness(minhash.fingerprint("a"), minhash.fingerprint("b")) - col(
        "exact"
    )
    pairs_df = spark.createDataFrame(rows, ["a", "b", "exact"])
    errors = np.reshape(pairs_df.select(error).collect(), (5, -1))
    assert np.abs(errors.mean(axis=1)).max() < 0.015
    assert errors.std(axis=1).max() < 0.05


def test_distinct_short_texts_have_low_similarity(spark):
    minhash = Fingerprinter()
    fingerprints = (minhash.fingerprint(concat(lit(prefix), "id")) for prefix in "ab")
    assert (
        max(spark.range(300).select(minhash.likeness(*fingerprints)).collect())[0] < 0.1
    )


def test_equal_tokens_give_equal_fingerprints_regardless_of_partitioning(spark):
    minhash = Fingerprinter()
    rows = [*edge_case_documents(), (1, " ONE\n")]
    fingerprint_col = minhash.fingerprint("text")
    partitioned_dfs = (table(spark, rows, partitions=count) for count in (1, 4))
    results = [
        dict(df.select("doc_id", as_hex(fingerprint_col)).collect())
        for df in partitioned_dfs
    ]
    fingerprints = results[0]
    assert fingerprints == results[1] and {
        len(value) for value in fingerprints.values()
    } == {256}
    assert (
        fingerprints[-1]
        == fingerprints[-2]
        == fingerprints[-3]
        != fingerprints[-4]
        == fingerprints[1]
    )
    null_col = lit(None).cast("array<long>")
    similarity_df = table(spark, rows).select(
        [minhash.likeness(fingerprint_col, x) for x in (fingerprint_col, null_col)]
    )
    assert set(similarity_df.collect()) == {(1.0, None)}


def test_handles_empty_input_and_rejects_invalid_bin_count(spark):
    assert table(spark, []).select(Fingerprinter().fingerprint("text")).collect() == []
    with pytest.raises(ValueError, match="multiple of 64"):
        Fingerprinter(bins=10)
