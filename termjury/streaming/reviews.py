"""Streaming review jobs for new conditions, listings and evaluations."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, struct, to_json
from pyspark.sql.streaming import StreamingQuery

from termjury.functions.common import digest
from termjury.functions.scores import median_vote_score, verdict
from termjury.operators.concepts import (
    CANDIDATE_COLUMNS,
    with_concept_text,
    filter_listings,
    require_columns,
)
from termjury.operators.panels import Panel
from termjury.operators.skew import spread_join
from termjury.operators.votes import collect_ballots
from termjury.plans.review import Review, review_conditions
from termjury.schemas import MEMBER_TYPES, PAIR_KEYS
from termjury.sources.scratch import materialize
from termjury.sources.tables import BatchId, Table
from termjury.streaming.dedup import deduplicate_stream
from termjury.streaming.sinks import KeyedTable, StreamRun


def review_submissions(
    conditions: DataFrame,
    concepts: DataFrame,
    panel: Panel,
    rubric: str,
    table: Table,
    run: StreamRun,
    types: Sequence[str] = MEMBER_TYPES,
    on_review: Callable[[Review], object] | None = None,
) -> StreamingQuery:
    """Review each micro-batch of submitted conditions, saving results before starting the next.

    The results table is the only state: a replayed batch skips stored sets and calls no model.
    """
    require_columns(concepts)

    def review_batch(batch_df: DataFrame, _: BatchId) -> None:
        batch_df = materialize(batch_df, "conditions", concepts.sparkSession)
        review = review_conditions(
            batch_df, concepts, panel, rubric, table=table, types=types
        )
        if on_review:
            on_review(review)

    return run.for_each_batch(conditions, "append", review_batch)


def queue_candidates(
    concepts: DataFrame,
    ledger: DataFrame,
    queue: Table,
    run: StreamRun,
    types: Sequence[str] = MEMBER_TYPES,
) -> StreamingQuery:
    """Append each candidate to ``queue`` when first seen, unless its pair has a stored result."""
    graded_pairs = materialize(ledger.select(*PAIR_KEYS).distinct(), "graded_pairs")
    # Deduplicate on a digest to keep synonyms and ancestors out of the state store.
    dedup_key = digest(to_json(struct(*CANDIDATE_COLUMNS))).alias("identity")
    listings = filter_listings(concepts, types).select(*CANDIDATE_COLUMNS, dedup_key)
    new_candidates = with_concept_text(deduplicate_stream(listings, ["identity"])).drop(
        "identity"
    )

    def write_batch(candidates: DataFrame, batch_id: BatchId) -> None:
        # Stateful streams disable AQE, which the join needs for skewed keys, so materialize first.
        candidates = materialize(candidates, "candidates", ledger.sparkSession)
        queue.append(
            spread_join(
                candidates, graded_pairs, PAIR_KEYS, "left_anti", nulls_match=True
            ),
            batch_id,
        )

    return run.for_each_batch(new_candidates, "append", write_batch)


def track_verdicts(
    ledger: DataFrame, verdicts: Table, run: StreamRun
) -> StreamingQuery:
    """Upsert each pair's verdict. A later row can raise a model's vote but not add a second one."""
    current_verdicts = (
        collect_ballots(ledger)
        .select(
            *PAIR_KEYS,
            size("ballot").cast("long").alias("n_votes"),
            median_vote_score(col("ballot")).alias("median_score"),
        )
        .withColumn("verdict", verdict(col("median_score")))
    )
    return run.for_each_batch(
        current_verdicts, "update", KeyedTable(verdicts, PAIR_KEYS).upsert
    )
