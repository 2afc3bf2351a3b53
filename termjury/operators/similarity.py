"""Set similarity search over concept sets without an all-pairs comparison.

Sets with identical members are first deduplicated into one *profile*. Profiles are then matched by
prefix and positional filtering (Xiao et al., 2008): with members sorted by ascending frequency, two
profiles can only be similar if enough members follow their first shared concept in both. Frequent
concepts sort last, so they generate almost no candidate pairs. Every candidate is verified by
computing its exact overlap, and the filters produce no false negatives.

The filters prune few pairs in a large group of near-duplicates. Searches that do not need all of
those pairs therefore start with approximate matches from a MinHash LSH forest (Bawa et al., 2005),
and run the exact search only on what remains unresolved.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
    xxhash64,
)

from termjury.operators.components import component_roots
from termjury.operators.skew import grid_join, running_total, spread_join
from termjury.sources.scratch import materialize

# The LSH forest parameters do not affect any correctness guarantee.
FOREST_TREES = 8
FOREST_DEPTHS = (1, 2, 4, 8, 16, 32)

# Prevents floating-point error in the filters from dropping a pair exactly at the threshold.
_EPSILON = 1e-9


@dataclass(frozen=True)
class Profiles:
    """Distinct set memberships, each identified by the lowest set ID with that membership.

    ``sets`` maps each ``concept_set_id`` in ``members`` to its ``profile``. ``entries`` has one row
    per profile and shared ``concept_id``, with the profile's ``size``, the concept's ``frequency``
    across profiles, and ``remaining``: the number of members from this one onward, rarest first.
    """

    members: DataFrame
    sets: DataFrame
    entries: DataFrame

    @classmethod
    def of(cls, members: DataFrame) -> "Profiles":
        """Build profiles from distinct ``concept_set_id`` and ``concept_id`` pairs."""
        members = materialize(members, "members")
        # The size and a 128-bit order-independent hash identify a membership without collecting it.
        fingerprint_cols = ["size", "hash_0", "hash_1"]
        hashed = members.groupBy("concept_set_id").agg(
            F.count("*").alias("size"),
            *(
                bit_xor(xxhash64(lit(n), "concept_id")).alias(f"hash_{n}")
                for n in (0, 1)
            ),
        )
        profile_ids = hashed.groupBy(*fingerprint_cols).agg(
            F.min("concept_set_id").alias("profile")
        )
        sets = spread_join(hashed, profile_ids, fingerprint_cols).select(
            "concept_set_id", "profile", "size"
        )
        sets = materialize(sets, "profiles")

        canonical_sets = sets.filter(col("concept_set_id") == col("profile"))
        profile_members = spread_join(members, canonical_sets, ["concept_set_id"]).drop(
            "concept_set_id"
        )
        # Concepts unique to one profile never overlap, and as the rarest do not affect `remaining`.
        frequencies = profile_members.groupBy("concept_id").agg(
            F.count("*").alias("frequency")
        )
        profile_members = spread_join(
            profile_members, frequencies.filter("frequency > 1"), ["concept_id"]
        )
        frequency_desc = [desc("frequency"), "concept_id"]
        entries = running_total(
            profile_members, lit(1), "remaining", frequency_desc, ["profile"]
        )
        return cls(members, sets, materialize(entries, "entries"))

    def prefixes(self, threshold: float) -> DataFrame:
        """Return entries that can be the first shared concept of a pair meeting the threshold."""
        if not 0 < threshold <= 1:
            raise ValueError("A similarity threshold must be above 0 and at most 1")
        return self.entries.filter(
            col("remaining") >= col("size") * threshold - _EPSILON
        )

    def buckets(self) -> DataFrame:
        """Assign an LSH ``bucket`` per profile, tree and depth; deeper ones are more selective."""
        min_hashes = [
            F.min(xxhash64("seed", lit(n))) for n in range(max(FOREST_DEPTHS))
        ]
        bucket_ids = array(*(xxhash64(*min_hashes[:depth]) for depth in FOREST_DEPTHS))
        return (
            self.entries.withColumn(
                "tree", explode(sequence(lit(1), lit(FOREST_TREES)))
            )
            .withColumn("seed", xxhash64("tree", "concept_id"))
            .groupBy("profile", "size", "tree")
            .agg(explode(bucket_ids).alias("bucket"))
            .drop("tree")
        )

    def verify(self, candidates: DataFrame) -> DataFrame:
        """Add ``n_shared`` and ``jaccard`` to pairs of ``profile`` and ``other_profile``."""
        pair_cols = ["profile", "other_profile", "size", "other_size"]
        members = self.entries.select("profile", "concept_id")
        pair_members = spread_join(
            candidates.select(*pair_cols).distinct(), members, ["profile"]
        )
        other_members = members.toDF("other_profile", "concept_id")
        shared = spread_join(
            pair_members, other_members, other_members.columns, "left_semi"
        )
        count = F.count("*")
        return shared.groupBy(*pair_cols).agg(
            count.alias("n_shared"),
            (count / (col("size") + col("other_size") - count)).alias("jaccard"),
        )


def find_similar_sets(members: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return every pair of sets with a Jaccard similarity of at least ``threshold``."""
    profiles = Profiles.of(members)
    prefixes = profiles.prefixes(threshold)
    candidates = _candidates(prefixes, prefixes, lit(threshold)).filter(
        "profile < other_profile"
    )
    similar = profiles.verify(candidates).filter(col("jaccard") >= threshold)
    duplicates = (
        profiles.sets.filter("concept_set_id != profile")
        .select("profile", "size")
        .distinct()
    )
    identical = duplicates.selectExpr(
        "*",
        "profile AS other_profile",
        "size AS other_size",
        "size AS n_shared",
        "1D AS jaccard",
    )

    sets = profiles.sets.select("concept_set_id", "profile")
    pairs = spread_join(
        similar.unionByName(identical), sets.toDF("one", "profile"), ["profile"]
    )
    other_sets = sets.toDF("other", "other_profile")
    pairs = grid_join(materialize(pairs, "similar"), other_sets, ["other_profile"])
    is_ordered = col("one") < col("other")
    return pairs.filter(is_ordered | (col("profile") != col("other_profile"))).select(
        least("one", "other").alias("set_a"),
        greatest("one", "other").alias("set_b"),
        when(is_ordered, col("size")).otherwise(col("other_size")).alias("size_a"),
        when(is_ordered, col("other_size")).otherwise(col("size")).alias("size_b"),
        "n_shared",
        "jaccard",
    )


def cluster_similar_sets(members: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Assign each set a family: its connected component over pairs that meet the threshold.

    A large group of near-duplicates has far more similar pairs than are needed to connect it, so
    LSH matches are clustered first and the exact search only looks for edges between clusters.
    """
    profiles = Profiles.of(members)
    prefixes = profiles.prefixes(threshold)
    buckets = profiles.buckets()

    def build_edges(candidates: DataFrame) -> DataFrame:
        similar = profiles.verify(candidates).filter(col("jaccard") >= threshold)
        return similar.select("profile", "other_profile")

    clusters = component_roots(
        build_edges(_lsh_candidate_pairs(buckets, buckets, threshold))
    )
    labelled = _with_root(prefixes, clusters, "cluster")
    is_cross_cluster = col("cluster") < col("other_cluster")
    cross_edges = build_edges(
        _candidates(labelled, labelled, lit(threshold), is_cross_cluster)
    )
    roots = component_roots(clusters.union(cross_edges))

    families = _with_root(profiles.sets, roots, "family_id").select(
        "concept_set_id", "family_id"
    )
    n_sets = families.groupBy("family_id").agg(F.count("*").alias("n_sets"))
    n_concepts = (
        spread_join(profiles.members, families, ["concept_set_id"])
        .groupBy("family_id")
        .agg(count_distinct("concept_id").alias("n_concepts"))
    )
    return spread_join(families, n_sets.join(n_concepts, "family_id"), ["family_id"])


def nearest_sets(
    members: DataFrame,
    reviewed: DataFrame,
    threshold: float = 0.3,
    tolerance: float = 0.1,
) -> DataFrame:
    """Match unreviewed sets to a ``reviewed`` set with a similarity of at least ``threshold``.

    Every set with such a neighbour gets a match within ``tolerance`` of its highest similarity.
    The exact search only considers sets that could exceed the best LSH match by the tolerance.
    """
    profiles = Profiles.of(members)
    reviewed = reviewed.select("concept_set_id")
    unreviewed = profiles.sets.join(reviewed, "concept_set_id", "left_anti")
    reviewed_profiles = (
        profiles.sets.join(reviewed, "concept_set_id", "left_semi")
        .groupBy("profile", "size")
        .agg(F.min("concept_set_id").alias("reviewed_set_id"))
    )
    reviewed_profiles = materialize(reviewed_profiles, "reviewed_profiles")

    def split_by_review_status(df: DataFrame) -> list[DataFrame]:
        return [
            spread_join(df, reviewed_profiles, ["profile"], how)
            for how in ("left_anti", "left_semi")
        ]

    lsh_matches = materialize(
        profiles.verify(
            _lsh_candidate_pairs(*split_by_review_status(profiles.buckets()), threshold)
        ),
        "guesses",
    )
    probe, indexed = split_by_review_status(profiles.prefixes(threshold))
    search_thresholds = (
        lsh_matches.filter(col("jaccard") >= threshold)
        .groupBy("profile")
        .agg((F.max("jaccard") + tolerance).alias("to_beat"))
    )
    probe = spread_join(probe, search_thresholds, ["profile"], "left")
    prefix_matches = profiles.verify(
        _candidates(probe, indexed, coalesce("to_beat", lit(threshold)))
    )

    matches = spread_join(
        lsh_matches.unionByName(prefix_matches).filter(col("jaccard") >= threshold),
        reviewed_profiles.selectExpr("profile AS other_profile", "reviewed_set_id"),
        ["other_profile"],
    )
    match_cols = ["reviewed_set_id", "n_shared", "jaccard"]
    identical = reviewed_profiles.selectExpr(
        "profile", "reviewed_set_id", "size AS n_shared", "1D AS jaccard"
    )
    best_matches = (
        identical.unionByName(matches.select("profile", *match_cols))
        .groupBy("profile")
        .agg(
            min_by(struct(*match_cols), struct(-col("jaccard"), match_cols[0])).alias(
                "match"
            )
        )
    )
    return spread_join(unreviewed, best_matches, ["profile"]).select(
        "concept_set_id", "match.*"
    )


def _candidates(
    probe: DataFrame,
    indexed: DataFrame,
    threshold: Column,
    predicate: Column | None = None,
) -> DataFrame:
    """Return pairs of prefix entries that share a concept and can still reach the threshold.

    Indexed entries are grouped into blocks by concept, size and position, so a single comparison
    prunes a block of any size. Only blocks that pass are split further by their other columns to
    evaluate ``predicate``.
    """
    indexed = _with_other_prefix(indexed)
    blocks = indexed.select("concept_id", "other_size", "other_remaining").distinct()
    position_filter = _can_reach_threshold(threshold, "remaining", "other_remaining")
    candidates = spread_join(probe, blocks, ["concept_id"]).filter(position_filter)
    if predicate is not None:
        sub_blocks = indexed.drop("other_profile").distinct()
        candidates = grid_join(candidates, sub_blocks, blocks.columns).filter(predicate)
        candidates = materialize(candidates, "promising")
        blocks = sub_blocks
    return grid_join(candidates, indexed, blocks.columns)


def _lsh_candidate_pairs(
    probe: DataFrame, indexed: DataFrame, threshold: float
) -> DataFrame:
    """Pair each probe profile with the smallest indexed profile in each of its LSH buckets."""
    representatives = (
        indexed.groupBy("bucket")
        .agg(F.min(struct("size", "profile")).alias("leader"))
        .selectExpr(
            "bucket", "leader.profile AS other_profile", "leader.size AS other_size"
        )
    )
    pairs = spread_join(probe, representatives, ["bucket"]).filter(
        "profile != other_profile"
    )
    size_filter = _can_reach_threshold(lit(threshold), "size", "other_size")
    return pairs.filter(size_filter).drop("bucket").distinct()


def _can_reach_threshold(threshold: Column, *overlap_bounds: str) -> Column:
    """Check whether two distinct profiles meet the threshold at their maximum possible overlap."""
    max_overlap = least(*overlap_bounds, greatest("size", "other_size") - 1)
    return (
        max_overlap / (col("size") + col("other_size") - max_overlap)
        >= threshold - _EPSILON
    )


def _with_other_prefix(entries: DataFrame) -> DataFrame:
    columns = [
        name for name in entries.columns if name not in ("concept_id", "frequency")
    ]
    return entries.select(
        "concept_id", *(col(name).alias(f"other_{name}") for name in columns)
    )


def _with_root(rows: DataFrame, roots: DataFrame, name: str) -> DataFrame:
    joined = spread_join(rows, roots.toDF("profile", name), ["profile"], "left")
    return joined.withColumn(name, coalesce(name, "profile"))
