"""Resumable review: skip stored sets, grade pending ones, commit results and return the table."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from termjury.functions.common import null_to_empty
from termjury.operators.concepts import (
    Concepts,
    as_concepts,
    filter_listings,
    prepare_concepts,
)
from termjury.operators.conditions import (
    Conditions,
    as_conditions,
    get_set_candidates,
    pending_sets,
)
from termjury.operators.evaluation import evaluate
from termjury.operators.panels import LivePanel, Panel
from termjury.operators.portions import (
    FiledRows,
    count_portions,
    adaptive_batches,
    assign_portions,
)
from termjury.operators.results import Grader, grade_and_tag
from termjury.plans.call_log import CallLog
from termjury.rubric import DEFAULT_RUBRIC
from termjury.schemas import (
    ALL_TYPES,
    EVALUATION_COLUMNS,
    LEDGER,
    MEMBER_TYPES,
    TAG_COLUMNS,
)
from termjury.sources.scratch import materialize
from termjury.sources.tables import Part, Table, as_table, empty_frame, read_parts

logger = logging.getLogger(__name__)

# By default, even a short live review commits about this many times.
MIN_COMMITS = 3

# A commit blocks all model calls and gets slower as the table accumulates commits, so portions
# that finish quickly are batched into one commit, up to about this many seconds of work.
SECONDS_PER_COMMIT = 60


@dataclass(frozen=True)
class Review:
    """The output of a review. All DataFrames read from storage and trigger no model calls."""

    results: DataFrame
    commits: Sequence[Part]

    @property
    def added(self) -> DataFrame:
        """The rows of ``results`` added by this run."""
        if not self.commits:
            return self.results.limit(0)
        return read_parts(self.results.sparkSession, self.commits)


def review_conditions(
    conditions: Conditions,
    concepts: Concepts,
    panel: Panel | None = None,
    rubric: str = DEFAULT_RUBRIC,
    *,
    table: Table | str | None = None,
    types: Sequence[str] = MEMBER_TYPES,
    grader: Grader | None = None,
    log: Table | str | None = None,
    sets_per_commit: int | None = None,
    tasks_per_commit: int | None = None,
    on_commit: Callable[[int, int], None] | None = None,
) -> Review:
    """Review every condition whose set has no row in ``table`` yet.

    Candidates of the given ``types`` are graded either by ``panel`` using ``rubric`` or by a
    custom ``grader``. If several conditions reference a set, the first is used. A set without
    candidates adds no rows and stays pending. Without a ``table``, nothing is skipped or saved.
    If ``log`` is given, every call made by the live panel is appended to that table.

    Sets are committed whole and in input order, so an interruption loses at most one commit's
    calls. A commit contains ``sets_per_commit`` sets, or else about ``tasks_per_commit`` tasks. If
    neither is set, live panel results are committed incrementally, in portions sized by call
    concurrency, and portions that take under a minute in total share a commit. Other results are
    written in one commit. After each commit, ``on_commit`` is called with the number of committed
    portions and the total.
    """
    concepts = as_concepts(concepts)
    if (panel is None) == (grader is None):
        raise ValueError("Give either a panel or a grader")
    if panel is not None and not panel.models:
        raise ValueError("The panel has no models")
    if any(
        size is not None and size < 1 for size in (sets_per_commit, tasks_per_commit)
    ):
        raise ValueError("sets_per_commit and tasks_per_commit must be at least 1")
    if log and not (table and isinstance(panel, LivePanel)):
        raise ValueError("A log of calls needs a live panel and a results table")
    spark = concepts.sparkSession
    table = as_table(spark, table) if table else None
    save = table.add if table else Part.in_scratch
    if log:
        call_log = CallLog(as_table(spark, log), table)
        call_log.settle()
        panel = replace(panel, keep_calls=True)
        save = call_log.commit
    stored = table.read(if_absent=LEDGER) if table else empty_frame(spark, LEDGER)
    pending = pending_sets(as_conditions(spark, conditions), stored)

    set_sizes = filter_listings(concepts, types).groupBy("concept_set_id").count()
    sets_with_sizes = pending.join(set_sizes, "concept_set_id")
    n_tasks = col("count") * (len(panel.models) if panel else 1)
    by_time = False
    if sets_per_commit:
        pending = assign_portions(sets_with_sizes, lit(1), sets_per_commit)
    elif tasks_per_commit:
        pending = assign_portions(sets_with_sizes, n_tasks, tasks_per_commit)
    elif table and panel and (target_size := panel.tasks_per_commit(spark)):
        pending = assign_portions(sets_with_sizes, n_tasks, target_size, MIN_COMMITS)
        by_time = True
    n_portions, batches = _plan_commit_batches(
        pending.drop("count"), concepts, types, panel, by_time
    )

    commits, n_committed = [], 0
    for n_batch_portions, candidates, batch_panel in batches:
        graded = (
            evaluate(candidates, batch_panel, rubric)
            if batch_panel
            else grade_and_tag(candidates, grader)
        )
        commits.append(
            save(graded.select(*TAG_COLUMNS, *graded.drop(*TAG_COLUMNS).columns))
        )
        n_committed += n_batch_portions
        logger.info("Review: %d of %d portions saved", n_committed, n_portions)
        if on_commit:
            on_commit(n_committed, n_portions)
    if log:
        call_log.close()
    review = Review(table.read(if_absent=LEDGER) if table else stored, commits)
    return review if table else replace(review, results=review.added)


def review_condition(
    condition: Mapping[str, object],
    concepts: Concepts,
    panel: Panel | None = None,
    rubric: str = DEFAULT_RUBRIC,
    *,
    table: Table | str | None = None,
    types: Sequence[str] = ALL_TYPES,
    grader: Grader | None = None,
) -> Review:
    """Review one condition, given by ``concept_set_id``, ``name`` and ``clinical_prompt``.

    Like ``review_conditions``, this is a no-op if the set is already stored, but by default it
    also grades recommended concepts.
    """
    set_concepts = _filter_to_set(concepts, condition.get("concept_set_id"))
    return review_conditions(
        [condition],
        set_concepts,
        panel,
        rubric,
        table=table,
        types=types,
        grader=grader,
    )


def review_concept_set(
    concepts: Concepts,
    concept_set_id: int | None,
    panel: Panel,
    rubric: str = DEFAULT_RUBRIC,
    clinical_prompt: str | None = "",
    *,
    table: Table | str | None = None,
    types: Sequence[str] = ALL_TYPES,
) -> DataFrame:
    """Review one set from scratch, overwriting the data and schema of ``table`` if given.

    If the set has no candidates, returns an empty DataFrame and leaves the table unchanged.
    """
    spark = concepts.sparkSession
    set_concepts = _filter_to_set(concepts, concept_set_id)
    if filter_listings(set_concepts, types).isEmpty():
        return empty_frame(spark, LEDGER).select(*EVALUATION_COLUMNS)
    candidates = prepare_concepts(set_concepts, types).withColumn(
        "clinical_prompt", null_to_empty(lit(clinical_prompt))
    )
    evaluations = evaluate(candidates, panel, rubric).select(*EVALUATION_COLUMNS)
    if table is None:
        return materialize(evaluations, "evaluations")
    return as_table(spark, table).replace(evaluations)


def _filter_to_set(concepts: Concepts, concept_set_id: object) -> DataFrame:
    return as_concepts(concepts).filter(col("concept_set_id") == lit(concept_set_id))


def _plan_commit_batches(
    sets: DataFrame,
    concepts: DataFrame,
    types: Sequence[str],
    panel: Panel | None,
    by_time: bool,
) -> tuple[int, Iterator[tuple[int, DataFrame, Panel | None]]]:
    """Return the total portion count and a (portion count, candidates, panel) tuple per commit.

    Inputs are scanned once.
    """
    candidates = get_set_candidates(sets, concepts, types)
    if "portion" not in sets.columns:
        return 1, iter([(1, candidates, panel and panel.for_sets(sets))])
    staged = FiledRows.of(candidates, "candidates", count_portions(sets))
    if by_time:
        return len(staged.portions), (
            (
                len(batch),
                staged.read(*batch),
                panel.for_sets(sets.filter(col("portion").isin(batch))),
            )
            for batch in adaptive_batches(
                staged.portions, SECONDS_PER_COMMIT, MIN_COMMITS
            )
        )
    get_panel = panel.by_portion(sets) if panel else lambda _: None
    return len(staged.portions), (
        (1, staged.read(n), get_panel(n)) for n in staged.portions
    )
