"""Similarity self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate documents with identical shingle sets into one distinct text.
2. Bucket the texts by MinHash LSH band. In a hot bucket, the texts close to a central text (the
   hub) form a clique, whose pairs are linked without being compared.
3. Split each bucket into strips (sub-buckets of bounded size). Each pair of strips forms a tile,
   unless both belong to the bucket's largest clique, so no task has to hold a whole hot bucket.
4. Assign each pair to the tile of its first shared band. There, apply the size filter and
   Bayesian pruning, which need only the sketches.
5. Fetch the texts of the remaining candidate pairs and compute their exact similarity per tile.

Pairs exist only inside a task. A tile emits one row per member, with its link count and minimum
connected id. A bucket of n texts, of which m are outside its largest clique, takes about m * n
comparisons, distributed evenly across the tiles.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from termjury.functions.common import null_to_empty
from termjury.llm.batches import (
    Batches,
    portions,
    find_run_boundaries,
    select_texts,
    rebatch_by_group,
)
from termjury.llm.crowds import (
    clique_similarity_threshold,
    find_hub_cliques,
    fetch_texts_by_id,
)
from termjury.llm.id_filter import build_id_filter
from termjury.llm.minhash import VALUES_PER_BAND, BayesianMinHash
from termjury.llm.words import Hashes, distinct, places, text_shingles
from termjury.operators.components import component_roots
from termjury.operators.skew import shuffle_partitions, spread_join
from termjury.sources.scratch import materialize

# Approximate shingles per strip. A fixed overhead per text also bounds the number of pairs.
STRIP_WEIGHT = 1 << 19
TEXT_WEIGHT_OVERHEAD = 1 << 10

_PAIR_BATCH_SIZE = 1 << 14
_SHINGLE_BATCH_SIZE = 1 << 12
_TILE_KEYS = ["bucket", "low_strip", "high_strip"]


def compute_similarity_classes(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    width: int = 5,
    tolerance: float = 1e-5,
    strip_weight: int = STRIP_WEIGHT,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links`` and ``n_copies`` for every document.

    Two documents are linked if the Jaccard similarity of their shingles, ``width`` lowercase words
    each, is at least ``threshold``. ``n_links`` counts a document's neighbours, and ``n_copies``
    those with an identical shingle set. ``class_id`` is the minimum id in its connected component.
    Every link is verified; a pair exactly at the threshold is missed with a probability on the
    order of ``tolerance``. ``strip_weight`` controls task size and does not affect the result.
    ``count_links=False`` omits ``n_links`` and finds the same classes with fewer comparisons.

    A text of fewer than ``width`` words is a single shingle. Null, empty and blank texts are
    duplicates of each other. Rows with the same id are deduplicated, keeping the text with the
    lowest hash. Rows with a null id and extra columns are ignored.
    """
    minhash = BayesianMinHash(threshold, tolerance)
    docs = select_texts(docs).filter(col("doc_id").isNotNull())
    sketches = materialize(_compute_sketches(docs, minhash, width), "sketches")
    texts = sketches.groupBy("digest").agg(
        *(F.min(name).alias(name) for name in ("doc_id", "size", "signature")),
        count("*").alias("copies"),
    )
    texts = materialize(texts, "distinct_texts")
    entries = materialize(
        _build_bucket_entries(texts, minhash, strip_weight), "bucket_entries"
    )
    hub_threshold = clique_similarity_threshold(threshold) if count_links else threshold
    cliques = find_hub_cliques(
        entries.filter("crowded"), texts, docs, minhash, width, hub_threshold
    )
    tiles = _assign_tiles(entries, texts, cliques, strip_weight)
    candidates = materialize(_suspects(tiles, minhash), "suspects")
    linked = _verify_candidates(candidates, docs, minhash, width).unionByName(
        _compute_clique_links(cliques, texts)
    )
    linked = materialize(linked, "linked")

    roots = component_roots(linked.select("doc_id", "connected")).toDF("doc_id", "root")
    link_stats = (
        linked.unionByName(roots, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(F.sum("partners").alias("partners"), F.min("root").alias("root"))
    )
    classes = texts.join(link_stats, "doc_id", "left").select(
        "digest",
        coalesce("root", "doc_id").alias("class_id"),
        (col("copies") - 1 + coalesce("partners", lit(0))).alias("n_links"),
        (col("copies") - 1).alias("n_copies"),
    )
    classes = classes if count_links else classes.drop("n_links")
    return spread_join(sketches.select("doc_id", "digest"), classes, ["digest"]).drop(
        "digest"
    )


def drop_near_duplicates(docs: DataFrame, **settings: float) -> DataFrame:
    """Keep the row with the lowest id in each class from ``compute_similarity_classes``.

    All columns are preserved. Rows with a null id belong to no class and are kept. Only potential
    duplicates are shuffled.
    """
    id_counts = docs.groupBy("doc_id").count()
    duplicate_ids = (
        compute_similarity_classes(docs, count_links=False, **settings)
        .join(id_counts, "doc_id")
        .filter("doc_id != class_id OR count > 1")
        .selectExpr("doc_id", "doc_id != class_id AS loses")
    )
    duplicate_ids = materialize(duplicate_ids, "contested")
    maybe_duplicate = build_id_filter(duplicate_ids) & col("doc_id").isNotNull()
    tiebreaker = struct(
        xxhash64(null_to_empty("row.text")), xxhash64(col("row").cast("string"))
    )
    return (
        docs.filter(maybe_duplicate)
        .select("doc_id", struct("*").alias("row"))
        .groupBy("doc_id")
        .agg(min_by("row", tiebreaker).alias("row"))
        .join(duplicate_ids.filter("loses"), "doc_id", "left_anti")
        .select("row.*")
        .union(docs.filter(~maybe_duplicate))
    )


def _compute_sketches(
    docs: DataFrame, minhash: BayesianMinHash, width: int
) -> DataFrame:
    """Compute the digest, size and MinHash signature of each document's shingle set."""

    def sketch_batches(batches: Batches) -> Batches:
        for batch in portions(batches):
            shingles = text_shingles(batch["text"], width)
            shingle_sets = [
                distinct(shingles.of(text_idx)) for text_idx in range(len(batch))
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "version": batch["version"],
                    "digest": [
                        xxhash.xxh3_128_digest(values) for values in shingle_sets
                    ],
                    "size": [len(values) for values in shingle_sets],
                    "signature": [
                        row.tobytes() for row in minhash.signatures(shingles)
                    ],
                }
            )

    return (
        docs.withColumn("version", xxhash64("text"))
        .mapInArrow(
            sketch_batches,
            "doc_id long, version long, digest binary, size long, signature binary",
        )
        .groupBy("doc_id")
        .agg(min_by(struct("digest", "size", "signature"), "version").alias("sketch"))
        .select("doc_id", "sketch.*")
    )


def _build_bucket_entries(
    texts: DataFrame, minhash: BayesianMinHash, strip_weight: int
) -> DataFrame:
    """Return one row per text and LSH bucket, excluding singleton buckets.

    ``crowded`` flags hot buckets, whose total weight exceeds one strip.
    """
    bucket_keys = [
        xxhash64(
            lit(band),
            substring("signature", band * VALUES_PER_BAND + 1, VALUES_PER_BAND),
        )
        for band in range(minhash.bands)
    ]
    entries = texts.select(
        "doc_id",
        (col("size") + TEXT_WEIGHT_OVERHEAD).alias("weight"),
        posexplode(array(*bucket_keys)).alias("band", "bucket"),
    )
    buckets = (
        entries.groupBy("bucket")
        .agg(
            count("*").alias("members"),
            (F.sum("weight") > strip_weight).alias("crowded"),
        )
        .filter("members > 1")
    )
    return spread_join(entries, buckets, ["bucket"])


def _plan_bucket_layouts(entries: DataFrame, strip_weight: int) -> DataFrame:
    """Find each bucket's largest clique (``core``) and the strip counts inside and outside it."""

    def count_strips(members: Column, weight: Column) -> Column:
        return least(members, ceil(weight / strip_weight)).cast("int")

    size_cols = ("members", "weight")
    largest_clique = F.max(
        when(col("hub").isNotNull(), struct("weight", "members", "hub"))
    )
    inner_sizes = [zeroifnull(f"core.{name}") for name in size_cols]
    outer_sizes = [
        col(name) - size for name, size in zip(size_cols, inner_sizes, strict=True)
    ]
    return (
        entries.groupBy("bucket", "hub")
        .agg(count("*").alias("members"), F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            largest_clique.alias("core"),
            *(F.sum(name).alias(name) for name in size_cols),
        )
        .select(
            "bucket",
            col("core.hub").alias("core"),
            count_strips(*inner_sizes).alias("inner_strips"),
            count_strips(*outer_sizes).alias("outer_strips"),
        )
    )


def _assign_tiles(
    entries: DataFrame, texts: DataFrame, cliques: DataFrame, strip_weight: int
) -> DataFrame:
    """Return one row per text and assigned tile. A bucket that is not hot is a single tile.

    Strips outside a bucket's largest clique are numbered first and paired with every strip. Strips
    inside it are paired only with outer strips, so a bucket that is a single clique has no tiles.
    """
    layouts = _plan_bucket_layouts(
        entries.filter("crowded").join(cliques, "doc_id", "left"), strip_weight
    )
    n_inner = col("inner_strips")
    n_outer = col("outer_strips")
    in_core = col("hub") == col("core")
    id_hash = xxhash64("doc_id")
    strip = when(in_core, n_outer + pmod(id_hash, n_inner)).otherwise(
        pmod(id_hash, n_outer)
    )
    n_paired_strips = when(in_core, n_outer).otherwise(n_outer + n_inner)
    members = entries.select("doc_id", "band", "bucket")
    return (
        spread_join(members, materialize(layouts, "layouts"), ["bucket"], "left")
        .fillna({"inner_strips": 0, "outer_strips": 1})
        .filter(n_outer > 0)
        .join(texts.drop("digest").join(cliques, "doc_id", "left"), "doc_id")
        .withColumn("strip", strip.cast("int"))
        .withColumn("other", explode(sequence(lit(0), n_paired_strips - 1)))
        .withColumn("low_strip", least("strip", "other"))
        .withColumn("high_strip", greatest("strip", "other"))
        .drop("core", "inner_strips", "outer_strips", "other")
    )


def _compute_clique_links(cliques: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each clique member's hub and the document count of the other members.

    The output schema matches ``_verify_candidates``.
    """
    members = cliques.join(texts.select("doc_id", "copies"), "doc_id")
    totals = members.groupBy("hub").agg(F.sum("copies").alias("total"))
    return spread_join(members, totals, ["hub"]).selectExpr(
        "doc_id", "total - copies AS partners", "hub AS connected"
    )


def _repartition_by_tile(members: DataFrame) -> DataFrame:
    n_partitions = shuffle_partitions(members.sparkSession)
    return members.repartition(n_partitions, *_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "strip"
    )


def _suspects(members: DataFrame, minhash: BayesianMinHash) -> DataFrame:
    """Return the members that are in at least one candidate pair in their tile."""

    def filter_candidates(batches: Batches) -> Batches:
        for batch in rebatch_by_group(batches, _TILE_KEYS):
            is_candidate = np.zeros(len(batch), bool)
            for left, right in _candidates(batch, minhash):
                is_candidate[left] = is_candidate[right] = True
            yield batch.filter(is_candidate)

    return _repartition_by_tile(members).mapInArrow(filter_candidates, members.schema)


def _candidates(tiles: pa.RecordBatch, minhash: BayesianMinHash) -> Iterator[tuple]:
    """Yield batches of row indices for the pairs that belong to these tiles and pass pruning."""
    bucket, low, high, strip, band, size = (
        tiles[name].to_numpy() for name in (*_TILE_KEYS, "strip", "band", "size")
    )
    hub = tiles["hub"].fill_null(0).to_numpy()
    no_hub = np.asarray(tiles["hub"].is_null())
    signatures = minhash.unpack(tiles["signature"])
    band_keys = minhash.band_keys(signatures)
    tile_end, strip_end = (
        np.repeat(bounds[1:], np.diff(bounds))
        for bounds in (
            find_run_boundaries(bucket, low, high),
            find_run_boundaries(bucket, low, high, strip),
        )
    )
    # In a single-strip tile, pair each row with the later rows; otherwise with the other strip.
    right_start = np.where(low == high, np.arange(len(tiles)) + 1, strip_end)
    counts = tile_end - right_start
    for start, stop in itertools.pairwise(
        find_run_boundaries(np.cumsum(counts) // _PAIR_BATCH_SIZE)
    ):
        left = np.repeat(np.arange(start, stop), counts[start:stop])
        right = right_start[left] + places(counts[start:stop])
        sizes = size[left], size[right]
        similar_size = np.minimum(*sizes) / np.maximum(*sizes) >= minhash.threshold
        needs_check = similar_size & (
            no_hub[left] | no_hub[right] | (hub[left] != hub[right])
        )
        left = left[needs_check]
        right = right[needs_check]
        first_band = minhash.first_shared_band(band_keys[left], band_keys[right])
        belongs_to_tile = (first_band == band[left]) & (first_band == band[right])
        yield minhash.prune(signatures, left[belongs_to_tile], right[belongs_to_tile])


def _verify_candidates(
    candidates: DataFrame, docs: DataFrame, minhash: BayesianMinHash, width: int
) -> DataFrame:
    """Verify candidate pairs by exact Jaccard similarity.

    Return one row per tile and linked text, with its linked document count and minimum connected
    id within that tile.
    """

    def verify_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_group(portions(batches), _TILE_KEYS):
            left, right = map(
                np.concatenate, zip(*_candidates(batch, minhash), strict=True)
            )
            ids, size, copies = (
                batch[name].to_numpy() for name in ("doc_id", "size", "copies")
            )
            n_shared = _count_shared_shingles(
                text_shingles(batch["text"], width), left, right
            )
            is_match = (
                n_shared / (size[left] + size[right] - n_shared) >= minhash.threshold
            )
            left, right = left[is_match], right[is_match]
            n_links = np.zeros(len(batch), np.int64)
            np.add.at(n_links, left, copies[right])
            np.add.at(n_links, right, copies[left])
            result = {
                "doc_id": ids,
                "partners": n_links,
                "connected": _min_connected_ids(ids, left, right),
            }
            yield pa.record_batch(result).filter(n_links > 0)

    tiles = _repartition_by_tile(
        candidates.join(fetch_texts_by_id(candidates, docs), "doc_id")
    )
    return tiles.mapInArrow(
        verify_batches, "doc_id long, partners long, connected long"
    )


def _count_shared_shingles(
    shingles: Hashes, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute each pair's exact intersection size, using bitsets over the recurring shingles."""
    order = np.argsort(shingles.values)
    occurrences = np.diff(find_run_boundaries(shingles.values[order]))
    text_indices = shingles.owners[order[np.repeat(occurrences > 1, occurrences)]]
    occurrences = occurrences[occurrences > 1]
    batch_ids, bits = np.divmod(
        np.repeat(np.arange(len(occurrences)), occurrences), _SHINGLE_BATCH_SIZE
    )
    n_shared = np.zeros(len(left), np.int64)
    for start, stop in itertools.pairwise(find_run_boundaries(batch_ids)):
        present = np.zeros((len(shingles), _SHINGLE_BATCH_SIZE), bool)
        present[text_indices[start:stop], bits[start:stop]] = True
        bitsets = np.packbits(present, axis=1).view(np.uint64)
        for offset in range(0, len(left), _PAIR_BATCH_SIZE):
            pairs = slice(offset, offset + _PAIR_BATCH_SIZE)
            intersection = bitsets[left[pairs]] & bitsets[right[pairs]]
            n_shared[pairs] += np.bitwise_count(intersection).sum(
                axis=1, dtype=np.int64
            )
    return n_shared


def _min_connected_ids(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum id in each row's connected component, treating the pairs as edges."""
    parent = np.arange(len(ids))
    while (parent[left] != parent[right]).any():
        roots = parent[left], parent[right]
        np.minimum.at(parent, np.maximum(*roots), np.minimum(*roots))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    min_ids = ids.copy()
    np.minimum.at(min_ids, parent, ids)
    return min_ids[parent]
