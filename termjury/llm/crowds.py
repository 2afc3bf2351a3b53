"""Find the cores of large near-duplicate clusters with one comparison per document.

Documents similar to a central document (their hub) do not need pairwise comparison, because those
linked to the hub are already connected. Those within half the maximum link distance of the hub
also form a clique, since Jaccard distance satisfies the triangle inequality.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, min_by, struct, xxhash64

from termjury.llm.batches import Batches, portions
from termjury.llm.id_filter import build_id_filter
from termjury.llm.minhash import BayesianMinHash
from termjury.llm.words import distinct, text_shingles
from termjury.operators.skew import spread_join
from termjury.sources.scratch import materialize


def clique_similarity_threshold(threshold: float) -> float:
    """Return the hub similarity that guarantees pairwise ``threshold``, with a rounding margin."""
    return (1 + threshold) / 2 + 1e-9


def find_hub_cliques(
    hot_buckets_df: DataFrame,
    signatures_df: DataFrame,
    docs: DataFrame,
    minhash: BayesianMinHash,
    shingle_size: int,
    min_similarity: float,
) -> DataFrame:
    """Return ``doc_id`` and ``hub`` pairs whose exact similarity is at least ``min_similarity``.

    ``hot_buckets_df`` has ``doc_id``, ``bucket`` and the bucket size in ``members``.
    ``signatures_df`` provides the MinHash signatures and ``docs`` the text. Each document is
    assigned to at most one hub.
    """

    def verify(batches: Batches) -> Batches:
        for batch in portions(batches):
            shingles, hub_shingles = (
                text_shingles(batch[name], shingle_size)
                for name in ("text", "hub_text")
            )
            similarities = np.array(
                [
                    _jaccard(shingles.of(row), hub_shingles.of(row))
                    for row in range(len(batch))
                ]
            )
            yield batch.select(["doc_id", "hub"]).filter(similarities >= min_similarity)

    candidates_df = materialize(
        _prune_candidate_pairs(_assign_hubs(hot_buckets_df), signatures_df, minhash),
        "likely_cores",
    )
    if candidates_df.isEmpty():
        return candidates_df
    ids_df = candidates_df.select(explode(array("doc_id", "hub")).alias("doc_id"))
    pairs_df = _join_doc_and_hub_values(
        candidates_df, fetch_texts_by_id(ids_df, docs), "text"
    )
    return materialize(pairs_df.mapInArrow(verify, candidates_df.schema), "cores")


def fetch_texts_by_id(ids_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Return one ``text`` per ``doc_id`` in ``ids_df``, possibly with a few false positives.

    All other documents are filtered out before the shuffle.
    """
    return (
        docs.filter(build_id_filter(ids_df))
        .groupBy("doc_id")
        .agg(min_by("text", xxhash64("text")).alias("text"))
    )


def _assign_hubs(hot_buckets_df: DataFrame) -> DataFrame:
    """Assign each document to the most central document that shares a bucket with it.

    The larger a document's buckets, the closer it is to its cluster's common text. An unrelated
    document that collides with one of these buckets by chance therefore never becomes the hub.
    """
    centrality_df = hot_buckets_df.groupBy("doc_id").agg(
        F.sum("members").alias("centrality")
    )
    bucket_hubs_df = (
        hot_buckets_df.join(centrality_df, "doc_id")
        .groupBy("bucket")
        .agg(F.max(struct("centrality", "doc_id")).alias("leader"))
    )
    return (
        spread_join(hot_buckets_df, bucket_hubs_df, ["bucket"])
        .groupBy("doc_id")
        .agg(F.max("leader")["doc_id"].alias("hub"))
    )


def _prune_candidate_pairs(
    pairs_df: DataFrame, signatures_df: DataFrame, minhash: BayesianMinHash
) -> DataFrame:
    """Drop document-hub pairs whose MinHash signatures rule out a match."""

    def prune(batches: Batches) -> Batches:
        for batch in portions(batches, "signature"):
            signatures = [
                minhash.unpack(batch[name]) for name in ("signature", "hub_signature")
            ]
            indices = np.arange(len(batch))
            candidate_indices, _ = minhash.prune(
                np.vstack(signatures), indices, indices + len(batch)
            )
            yield batch.select(["doc_id", "hub"]).take(candidate_indices)

    return _join_doc_and_hub_values(pairs_df, signatures_df, "signature").mapInArrow(
        prune, "doc_id long, hub long"
    )


def _join_doc_and_hub_values(
    pairs_df: DataFrame, values_df: DataFrame, column: str
) -> DataFrame:
    lookup_df = values_df.select("doc_id", column)
    return spread_join(
        pairs_df.join(lookup_df, "doc_id"),
        lookup_df.toDF("hub", f"hub_{column}"),
        ["hub"],
    )


def _jaccard(left: np.ndarray, right: np.ndarray) -> float:
    combined = np.concatenate([distinct(left), distinct(right)])
    union_size = len(distinct(combined))
    return (len(combined) - union_size) / union_size
