"""Recommend concepts for a set based on similar sets.

Counting co-occurrences would require pairing all members of a set. Instead, sets are clustered
with several MinHash functions, as in Das et al. (2007): two sets share a cluster with probability
equal to their Jaccard similarity, and the concepts in each cluster become candidates.
Very large sets rarely collide with small ones, so the cost stays proportional to the input size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, explode, lit, xxhash64

from termjury.operators.concepts import preferred_names, set_members
from termjury.operators.skew import grid_join, spread_join, top_k_per_group
from termjury.schemas import PAIR_KEYS
from termjury.sources.scratch import materialize


def recommend_concepts(
    concepts: DataFrame,
    top_k: int = 10,
    n_hashes: int = 16,
    min_confidence: float = 0.2,
    seed: int = 0,
) -> DataFrame:
    """Return the ``top_k`` concepts per set, excluding those it already lists under any type.

    A concept is a candidate if at least ``min_confidence`` of the other sets in a cluster contain
    it. ``score`` is that fraction averaged over all hash functions, between 0 and 1.
    """
    members = materialize(set_members(concepts), "members")
    min_hashes = [
        F.min(xxhash64(lit(seed), lit(n), "concept_id")) for n in range(n_hashes)
    ]
    assignments = members.groupBy("concept_set_id").agg(
        explode(array(*min_hashes)).alias("cluster")
    )
    sizes = assignments.groupBy("cluster").agg((count("*") - 1).alias("n_others"))
    assignments = materialize(
        spread_join(assignments, sizes.filter("n_others > 0"), ["cluster"]), "clusters"
    )

    candidates = (
        spread_join(members, assignments, ["concept_set_id"])
        .groupBy("cluster", "concept_id")
        .agg((count("*") / F.max("n_others")).alias("confidence"))
        .filter(col("confidence") >= min_confidence)
        # A confidence above 1 means every set in the cluster already contains the concept.
        .filter(col("confidence") <= 1)
    )
    scored = (
        grid_join(materialize(candidates, "proposals"), assignments, ["cluster"])
        .groupBy(*PAIR_KEYS)
        .agg(F.round(F.sum("confidence") / n_hashes, 9).alias("score"))
        .join(concepts.select(*PAIR_KEYS).distinct(), list(PAIR_KEYS), "left_anti")
    )
    top_concepts = top_k_per_group(
        scored, ["concept_set_id"], [desc("score"), "concept_id"], top_k
    )
    with_names = spread_join(
        top_concepts, preferred_names(concepts), ["concept_id"], "left"
    )
    return with_names.select(*PAIR_KEYS, "concept_name", "place", "score")
