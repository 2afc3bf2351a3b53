"""Tests comparing the Jaccard similarity join with a brute-force all-pairs reference."""

import itertools
import random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from termjury.llm import jaccard_join
from termjury.llm.batches import select_texts
from termjury.llm.jaccard_join import drop_near_duplicates, compute_similarity_classes
from termjury.llm.minhash import BayesianMinHash, posterior
from termjury.llm.words import text_shingles
from tests.llm.corpus import edge_case_documents, prose, replace_random_words, table


def brute_force_clusters(rows, threshold):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").lower().encode().split()
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        }
    shingles.pop(None, None)
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    link_counts = dict.fromkeys(shingles, 0)
    duplicate_counts = dict.fromkeys(shingles, 0)
    for a, b in itertools.combinations(shingles, 2):
        n_shared = len(shingles[a] & shingles[b])
        if n_shared / (len(shingles[a]) + len(shingles[b]) - n_shared) >= threshold:
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
            for doc_id in (a, b):
                link_counts[doc_id] += 1
                duplicate_counts[doc_id] += shingles[a] == shingles[b]
    return sorted(
        (doc_id, min(clusters[doc_id]), link_counts[doc_id], duplicate_counts[doc_id])
        for doc_id in shingles
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    base_words = prose(rng, 150)
    chain_words = prose(rng, 400)
    shared_prefix = prose(rng, 60)
    boundary_words = [f"e{i}" for i in range(14)]
    texts = [
        *(prose(rng, rng.randint(1, 200)) for _ in range(60)),
        *(replace_random_words(rng, base_words, rng.randint(0, 5)) for _ in range(150)),
        *[[word.upper() for word in base_words]] * 100,
        *(chain_words[start : start + 200] for start in range(0, 200, 15)),
        *(shared_prefix + prose(rng, rng.randint(5, 80)) for _ in range(40)),
        *(boundary_words[:length] for length in (14, 12, 11)),
        ["again"] * 50,
        ["again"] * 9,
    ]
    rng.shuffle(texts)
    return [
        (doc_id, " ".join(words)) for doc_id, words in enumerate(texts)
    ] + edge_case_documents()


@pytest.mark.parametrize(
    "threshold, strip_weight", [(0.8, 2**19), (0.8, 20_000), (0.6, 50_000)]
)
def test_clusters_and_link_counts_match_brute_force(
    spark, rows, threshold, strip_weight
):
    clusters_df = compute_similarity_classes(
        table(spark, rows), threshold=threshold, strip_weight=strip_weight
    )
    assert sorted(map(tuple, clusters_df.collect())) == brute_force_clusters(
        rows, threshold
    )


def test_clusters_are_unchanged_without_link_counting(spark, rows):
    clusters_df = compute_similarity_classes(
        table(spark, rows), strip_weight=20_000, count_links=False
    )
    expected = [
        (doc_id, root, n_duplicates)
        for doc_id, root, _, n_duplicates in brute_force_clusters(rows, 0.8)
    ]
    assert sorted(map(tuple, clusters_df.collect())) == expected


def test_splits_skewed_buckets_into_small_tiles(spark):
    rng = random.Random(3)
    base_words = prose(rng, 100)
    minhash = BayesianMinHash(0.8, 1e-5)
    docs_df = table(
        spark,
        [(n, " ".join(replace_random_words(rng, base_words, 1))) for n in range(600)],
    )
    sketches_df = jaccard_join._compute_sketches(select_texts(docs_df), minhash, 5)
    entries_df = jaccard_join._build_bucket_entries(sketches_df, minhash, 50_000)
    empty_cores_df = spark.range(0).selectExpr("id AS doc_id", "id AS hub")
    tiles_df = jaccard_join._assign_tiles(
        entries_df, sketches_df, empty_cores_df, 50_000
    )
    tile_sizes_df = tiles_df.groupBy("bucket", "low_strip", "high_strip").count()
    assert tile_sizes_df.agg(F.max("count")).first()[0] < 130


def test_dense_cluster_core_is_compared_only_with_non_core_documents(spark):
    rng = random.Random(5)
    base_words = prose(rng, 300)
    edit_counts = [1] * 300 + [4, 5, 6, 7, 12]
    rows = [
        (-n, " ".join(replace_random_words(rng, base_words, count)))
        for n, count in enumerate(edit_counts)
    ]
    rows += [(n, rows[n][1]) for n in (1, 2, 301)]
    with patch.object(
        jaccard_join, "_suspects", wraps=jaccard_join._suspects
    ) as candidates_spy:
        clusters_df = compute_similarity_classes(
            table(spark, rows), strip_weight=20_000
        )
    assert sorted(map(tuple, clusters_df.collect())) == brute_force_clusters(rows, 0.8)
    # Without the core optimization, a document would be replicated to 20 tiles, one per bucket strip.
    tiles_per_entry_df = (
        candidates_spy.call_args.args[0].groupBy("doc_id", "bucket").count()
    )
    assert (
        tiles_per_entry_df.filter("doc_id > -300").agg(F.max("count")).first()[0] == 1
    )


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    minhash = BayesianMinHash(0.8, 1e-5)
    rng = random.Random(4)

    def count_retained_pairs(n_shared):
        words = [[f"w{rng.getrandbits(40)}" for _ in range(104)] for _ in range(500)]
        texts = [" ".join(w[:length]) for w in words for length in (104, n_shared + 4)]
        signatures = minhash.signatures(text_shingles(pa.array(texts), 5))
        return len(
            minhash.prune(signatures, np.arange(0, 1_000, 2), np.arange(1, 1_000, 2))[0]
        )

    assert count_retained_pairs(80) == 500
    assert count_retained_pairs(40) == 0
    assert (np.diff(posterior(24, 0.8)) >= 0).all()
    assert posterior(0, 0.8) == pytest.approx([0.2])


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    docs_df = table(
        spark, [*edge_case_documents(), (5, "ONE"), (6, "either this"), (6, "or that")]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(str(row.doc_id) for row in deduplicated_df.collect()) == sorted(
        map(str, [None, -8, -7, -6, -5, -4, -3, 6])
    )


def test_empty_input_returns_no_clusters(spark):
    assert compute_similarity_classes(table(spark, [])).collect() == []
