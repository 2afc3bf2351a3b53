"""Traverse the vocabulary's is-a hierarchy, handling arbitrary depth and cycles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
)

from termjury.operators.concepts import preferred_names
from termjury.operators.skew import spread_join
from termjury.sources.scratch import materialize

ANCESTOR_SEPARATOR = "; "

_CLOSURE_KEYS = ("concept_id", "ancestor_concept_id")


def direct_links(links: DataFrame) -> DataFrame:
    """Return the distinct child-parent links, excluding self-loops."""
    valid_links = links.filter(col("concept_id") != col("parent_concept_id"))
    return valid_links.select("concept_id", "parent_concept_id").distinct()


def ancestor_closure(links: DataFrame) -> DataFrame:
    """Return the transitive closure of ``links``, with the shortest path length in ``levels``.

    Uses path doubling, so depth d takes about log2(d) iterations. Any shortest path longer than
    the current depth has a prefix of exactly that length, so only those frontier paths are
    extended. Only new pairs are materialized.
    """
    first_level = direct_links(links).toDF(*_CLOSURE_KEYS).withColumn("levels", lit(1))
    closure = frontier = materialize(first_level, "ancestors")
    depth = 1
    while not frontier.isEmpty():
        prefixes = frontier.select(*_CLOSURE_KEYS).toDF("concept_id", "via")
        suffixes = closure.toDF("via", "ancestor_concept_id", "levels")
        new_pairs = (
            spread_join(prefixes, suffixes, ["via"])
            .filter(col("concept_id") != col("ancestor_concept_id"))
            .groupBy(*_CLOSURE_KEYS)
            .agg((F.min("levels") + depth).alias("levels"))
            .join(closure, list(_CLOSURE_KEYS), "left_anti")
        )
        new_pairs = materialize(new_pairs, "ancestors")
        closure = closure.unionByName(new_pairs)
        depth *= 2
        frontier = new_pairs.filter(col("levels") == depth)
    return closure


def ancestors_of(concepts: DataFrame, links: DataFrame) -> DataFrame:
    """Return the ``ancestor_closure`` rows whose concept is in the single-column ``concepts``."""
    return _shortest_paths(concepts, direct_links(links)).toDF(*_CLOSURE_KEYS, "levels")


def descendants_of(concepts: DataFrame, links: DataFrame) -> DataFrame:
    """Return the ``ancestor_closure`` rows whose ancestor is in the single-column ``concepts``."""
    reversed_links = direct_links(links).select("parent_concept_id", "concept_id")
    return (
        _shortest_paths(concepts, reversed_links)
        .select("end", "start", "levels")
        .toDF(*_CLOSURE_KEYS, "levels")
    )


def _shortest_paths(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``start``, ``end`` and ``levels`` for the shortest paths from each source node.

    Each iteration extends the known paths by one jump, then self-joins the jump table to double
    the jump length. This takes about as many iterations as the transitive closure, but for
    non-source nodes only the jumps are materialized, not all of their paths.
    """

    def extend_paths(paths: DataFrame) -> DataFrame:
        prefixes = paths.withColumnRenamed("end", "via")
        extended = spread_join(prefixes, jumps.toDF("via", "end"), ["via"])
        return extended.filter(col("start") != col("end")).drop("via")

    sources = materialize(sources.toDF("start").dropna().distinct(), "starts")
    jumps, jump_length = materialize(edges.toDF("start", "end"), "leaps"), 1
    first_level = spread_join(jumps, sources, ["start"], "left_semi").withColumn(
        "levels", lit(1)
    )
    known_paths = materialize(first_level, "paths")
    while True:
        new_paths = (
            extend_paths(known_paths)
            .groupBy("start", "end")
            .agg((F.min("levels") + jump_length).alias("levels"))
            .join(known_paths, ["start", "end"], "left_anti")
        )
        new_paths = materialize(new_paths, "paths")
        known_paths = known_paths.unionByName(new_paths)
        jump_length *= 2
        if new_paths.filter(col("levels") == jump_length).isEmpty():
            return known_paths
        jumps = materialize(extend_paths(jumps).distinct(), "leaps")


def missing_ancestor_texts(concepts: DataFrame, links: DataFrame) -> DataFrame:
    """Build ancestor text, nearest first, for concepts with null ``ancestors`` in any listing.

    Ancestors with no name in ``concepts`` are skipped. The text is null if none has a name.
    """
    target_ids = (
        concepts.filter(col("ancestors").isNull())
        .select("concept_id")
        .dropna()
        .distinct()
    )
    names = preferred_names(concepts).toDF("ancestor_concept_id", "name")
    nearest_first = sort_array(
        collect_list(struct("levels", "ancestor_concept_id", "name"))
    )
    texts = (
        spread_join(ancestors_of(target_ids, links), names, ["ancestor_concept_id"])
        .groupBy("concept_id")
        .agg(
            array_join(nearest_first["name"], ANCESTOR_SEPARATOR).alias("ancestors"),
            count("*").alias("n_ancestors"),
        )
    )
    return target_ids.join(texts, "concept_id", "left").fillna(0, "n_ancestors")
