"""Cluster model explanations of borderline grades into themes that show why concepts are uncertain."""

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    get,
    lit,
    log1p,
    lower,
    max_by,
    replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    trim,
)

from termjury.functions.common import null_to_empty, words
from termjury.functions.scores import BORDERLINE_GRADES
from termjury.operators.skew import spread_join, top_k_per_group
from termjury.operators.votes import scored_rows
from termjury.schemas import TASK_KEYS
from termjury.sources.scratch import materialize

KEYWORDS_PER_THEME = 5

_MASKS = {"concept_name": "<concept>", "condition": "<condition>"}
_EMPTY_REMARK_MARKER = "n/a"

# Used in clustering, but too uninformative to be theme keywords.
_STOP_WORDS = "a an and are as but by concept condition for in is it its of or that the this to with"

# Average number of weighted points that each distinct term list is split into for clustering.
_PARTS_PER_WORDING = 4


@dataclass(frozen=True)
class Themes:
    """Remarks clustered into themes.

    ``remarks`` has one row per ``clause`` that a model wrote about a borderline concept, with its
    ``theme``; ``keywords`` holds each theme's keywords, indexed by theme ID.
    """

    remarks: DataFrame
    keywords: list[str]

    def by_set(self) -> DataFrame:
        """Aggregate remarks by set and theme to show what each description should clarify."""
        return self.remarks.groupBy("concept_set_id", "theme").agg(
            get(lit(self.keywords).cast("array<string>"), "theme").alias("keywords"),
            count("*").alias("n_remarks"),
            count_distinct("concept_id").alias("n_concepts"),
            avg("score").alias("mean_score"),
        )

    def overview(self) -> DataFrame:
        """Summarize each theme with its keywords, most frequent clause and counts.

        ``most_affected_set_id`` is the set in which the theme is most overrepresented.
        """
        set_stats = materialize(self.by_set(), "themes_by_set")
        n_total = set_stats.agg(F.sum("n_remarks")).first()[0]
        for key, name in (("concept_set_id", "in_set"), ("theme", "in_theme")):
            totals = set_stats.groupBy(key).agg(F.sum("n_remarks").alias(name))
            set_stats = spread_join(set_stats, totals, [key], nulls_match=True)
        n_remarks = col("n_remarks")
        expected = col("in_set") / lit(n_total) * col("in_theme")
        residual_key = struct((n_remarks - expected) / sqrt(expected), "concept_set_id")
        theme_stats = set_stats.groupBy("theme", "keywords").agg(
            F.sum(n_remarks).alias("n_remarks"),
            F.sum("n_concepts").alias("n_concepts"),
            count("*").alias("n_sets"),
            (F.sum(col("mean_score") * n_remarks) / F.sum(n_remarks)).alias(
                "mean_score"
            ),
            max_by("concept_set_id", residual_key).alias("most_affected_set_id"),
        )
        examples = (
            self.remarks.groupBy("theme", "clause")
            .count()
            .groupBy("theme")
            .agg(max_by("clause", struct("count", "clause")).alias("example"))
        )
        return spread_join(theme_stats, examples, ["theme"], nulls_match=True)


def find_themes(
    ledger: DataFrame, n_themes: int = 30, seed: int = 0, n_features: int = 2**14
) -> Themes:
    """Cluster the clauses of borderline reasoning and commentary by k-means on TF-IDF vectors.

    Words are hashed into ``n_features`` buckets, so no vocabulary is collected and every clause
    gets a theme. Model output is repetitive, so term lists are deduplicated and weighted by count.
    """
    remarks = materialize(_extract_remarks(ledger), "remarks")
    term_lists = materialize(remarks.groupBy("terms").count(), "wordings")
    n_distinct, n_remarks = term_lists.agg(count("*"), F.sum("count")).first()
    n_themes = max(min(n_themes, n_distinct), 1)
    if n_themes == 1:
        assignments = term_lists.withColumn("theme", lit(0))
    else:
        encoder = Pipeline(
            stages=[
                HashingTF(numFeatures=n_features, inputCol="terms", outputCol="tf"),
                IDF(inputCol="tf", outputCol="tf_idf"),
                Normalizer(inputCol="tf_idf", outputCol="features"),
            ]
        ).fit(remarks)
        encoded = encoder.transform(term_lists.sortWithinPartitions("terms"))
        assignments = materialize(
            _cluster_remarks(encoded, n_remarks / n_distinct, n_themes, seed), "themes"
        )
    with_themes = spread_join(remarks, assignments.drop("count"), ["terms"])
    return Themes(
        with_themes.drop("terms"), _extract_keywords(assignments, n_remarks, n_themes)
    )


def _cluster_remarks(
    encoded: DataFrame, mean_count: float, n_themes: int, seed: int
) -> DataFrame:
    # Spark's k-means initialization ignores weights, so most centroids would start at rare
    # term lists. Compensate by splitting frequent ones into several equally weighted points.
    n_replicas = ceil(col("count") * _PARTS_PER_WORDING / mean_count)
    points = encoded.select(
        "features",
        (col("count") / n_replicas).alias("weight"),
        explode(sequence(lit(1), n_replicas)),
    )
    kmeans = KMeans(
        k=n_themes, seed=seed, maxIter=10, weightCol="weight", predictionCol="theme"
    )
    return kmeans.fit(points).transform(encoded).select("terms", "count", "theme")


def _extract_keywords(
    assignments: DataFrame, n_remarks: int, n_themes: int
) -> list[str]:
    """Return the words with the highest TF-IDF across each theme's remarks."""
    word_counts = (
        assignments.select("theme", "count", explode("terms").alias("word"))
        .filter(~col("word").isin(_STOP_WORDS.split()))
        .groupBy("theme", "word")
        .agg(F.sum("count").alias("uses"))
    )
    totals = word_counts.groupBy("word").agg(F.sum("uses").alias("overall"))
    tf_idf = col("uses") * log1p(lit(n_remarks) / col("overall"))
    top_words = top_k_per_group(
        word_counts.join(totals, "word"),
        ["theme"],
        [tf_idf.desc(), "word"],
        KEYWORDS_PER_THEME,
    )
    rows = sorted(top_words.select("theme", "place", "word").collect())
    return [
        ", ".join(row.word for row in rows if row.theme == theme)
        for theme in range(n_themes)
    ]


def _extract_remarks(ledger: DataFrame) -> DataFrame:
    """Extract clauses with names masked, so that they cluster by reason rather than by disease."""
    text = lower(concat_ws(". ", "reasoning", "commentary"))
    for column, mask in _MASKS.items():
        text = replace(text, lower(trim(null_to_empty(column))), lit(mask))
    clauses = transform(split(text, r"[.;!?]+(?:\s+|$)"), lambda clause: trim(clause))
    return (
        scored_rows(ledger)
        .filter(col("score").isin(*BORDERLINE_GRADES))
        .select(*TASK_KEYS, "score", explode(clauses).alias("clause"))
        .filter(col("clause") != _EMPTY_REMARK_MARKER)
        .distinct()
        .withColumn("terms", sort_array(words("clause")))
        .filter(size("terms") > 0)
    )
