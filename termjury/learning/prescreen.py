"""Approximate the panel with a cheap text classifier to reserve model calls for uncertain concepts."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_sort,
    arrays_overlap,
    ceil,
    col,
    concat,
    concat_ws,
    least,
    lit,
    size,
    transform,
    try_divide,
)

from termjury.functions.common import words
from termjury.functions.scores import ACCEPT_THRESHOLD
from termjury.learning.training import (
    fit_token_classifier,
    with_holdout_flag,
    with_probability,
)
from termjury.operators.concepts import CANDIDATE_COLUMNS, filter_listings
from termjury.operators.conditions import deduplicate_conditions
from termjury.operators.skew import spread_join
from termjury.operators.votes import median_scores
from termjury.schemas import PAIR_KEYS
from termjury.sources.scratch import materialize

_OVERLAP_BINS = 4
_WORD_COUNT_CAP = 8


def train_prescreen(
    concepts: DataFrame,
    conditions: DataFrame,
    ledger: DataFrame,
    path: str,
    seed: int = 0,
) -> DataFrame:
    """Train a classifier to predict panel acceptance, save it to ``path`` and score all pairs.

    ``label`` is the panel's decision, if any. Rows marked ``held_out`` are excluded from
    training. ``path`` must not already exist.
    """
    is_accepted = col("median_score") >= ACCEPT_THRESHOLD
    labels = median_scores(ledger).select(*PAIR_KEYS, is_accepted.alias("label"))
    listings = spread_join(
        _tokenize_listings(concepts, conditions), labels, PAIR_KEYS, "left"
    )
    listings = materialize(listings, "listings")
    has_label = col("label").isNotNull()
    examples = with_holdout_flag(listings, listings.filter(has_label), seed)
    classifier = fit_token_classifier(
        examples.filter(has_label & ~col("held_out")), n_features=2**16, max_passes=30
    )
    classifier.save(path)
    return _score_pairs(examples, classifier)


def apply_prescreen(concepts: DataFrame, conditions: DataFrame, path: str) -> DataFrame:
    """Predict ``p_accept`` for every pair in a new export using the classifier at ``path``."""
    return _score_pairs(
        _tokenize_listings(concepts, conditions), PipelineModel.load(path)
    )


def _score_pairs(listings: DataFrame, classifier: PipelineModel) -> DataFrame:
    """Return each pair's maximum listing score, just as a vote is a model's highest grade."""
    scored = with_probability(listings, classifier, "p_accept")
    return scored.groupBy(*scored.columns[:-1]).agg(F.max("p_accept").alias("p_accept"))


def _tokenize_listings(concepts: DataFrame, conditions: DataFrame) -> DataFrame:
    """Build feature tokens from the word overlap between each listing and its condition.

    Unlike disease names, overlap features generalize to unseen conditions. The remaining words of
    the concept name are also features ("acute" narrows, "without" negates), prefixed by whether
    the name mentions the condition.
    """
    condition_words = deduplicate_conditions(conditions.fillna("", "name")).select(
        "concept_set_id",
        words("condition").alias("title"),
        words("clinical_prompt").alias("brief"),
    )
    listings = filter_listings(concepts).filter(col("concept_id").isNotNull())
    listing_words = listings.select(*CANDIDATE_COLUMNS, "type").distinct()
    listing_words = listing_words.withColumns(
        {name: words(name) for name in CANDIDATE_COLUMNS[2:]}
    )

    def encode_overlap(source_col: str, reference_col: str) -> Column:
        ratio = try_divide(
            size(array_intersect(source_col, reference_col)), size(reference_col)
        )
        return concat_ws(
            "=", lit(f"{source_col}/{reference_col}"), ceil(ratio * _OVERLAP_BINS)
        )

    joined = spread_join(
        listing_words, condition_words, ["concept_set_id"]
    ).withColumns(
        {
            "names_it": arrays_overlap("concept_name", "title").cast("string"),
            "others": array_sort(array_except("concept_name", "title")),
        }
    )
    base_tokens = array(
        concat(lit("type="), "type"),
        encode_overlap("concept_name", "title"),
        encode_overlap("synonyms", "title"),
        encode_overlap("ancestors", "title"),
        encode_overlap("brief", "concept_name"),
        encode_overlap("brief", "ancestors"),
        concat_ws("+", "names_it", least(size("others"), lit(_WORD_COUNT_CAP))),
    )
    qualifier_tokens = transform(
        "others", lambda word: concat_ws(":", "names_it", word)
    )
    return joined.select(
        *PAIR_KEYS, concat(base_tokens, qualifier_tokens).alias("tokens")
    )
