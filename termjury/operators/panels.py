"""Panels that get model responses from live clients, a call log or cached results."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, min_by, pandas_udf, struct, when

import termjury
from termjury.functions.attempts import (
    NOT_RECORDED,
    first_call_per_attempt,
    resolve_attempts,
)
from termjury.functions.common import digest
from termjury.functions.replies import VALID, parse_reply, extract_review_fields
from termjury.operators.calling import (
    CALL_RESULT_SCHEMA,
    CALL_RESULT_COLUMNS,
    PromptExecutor,
    Clients,
)
from termjury.operators.portions import FiledRows, count_portions
from termjury.operators.skew import shuffle_partitions, spread_join
from termjury.schemas import MAX_ATTEMPTS, OUTCOME_COLUMNS, PAIR_KEYS, TASK_KEYS
from termjury.sources.scratch import materialize

# Approximate number of tasks per worker thread between commits in a live review.
TASKS_PER_THREAD = 1_000


class Panel(Protocol):
    """Interface for getting responses from the models that grade candidates."""

    @property
    def models(self) -> Sequence[str]:
        """The model aliases."""

    def answer(self, tasks: DataFrame, prompt: Column) -> DataFrame:
        """Add ``raw_llm_input`` and ``OUTCOME_COLUMNS`` to every row of ``tasks``.

        ``prompt`` is a column expression over ``tasks``, so the rubric is added after any
        shuffle. The result is lazy: materialize it before reuse to avoid repeating model calls.
        """

    def for_sets(self, sets: DataFrame) -> "Panel":
        """Return a panel that only needs to serve the ``concept_set_id`` values in ``sets``."""

    def by_portion(self, sets: DataFrame) -> Callable[[int], "Panel"]:
        """Like ``for_sets``, but return a factory that provides a panel for each ``portion``."""

    def tasks_per_commit(self, spark: SparkSession) -> int | None:
        """Return the target number of tasks per commit, or None if responses are free."""


@dataclass(frozen=True)
class LivePanel:
    """Calls models from the executors, retrying after call errors and malformed replies.

    ``clients`` maps each alias to its client. Clients are pickled, so pass a factory for any
    client that holds open connections.
    ``max_concurrent_calls`` limits in-flight calls across the whole cluster.
    ``backoff_seconds`` is the initial delay after a call error; it doubles with each attempt.
    ``keep_calls`` adds a ``calls`` column listing the calls made for each task.
    ``by_candidate`` co-locates tasks that differ only by model, so their prompt is shuffled and
    stored roughly once. Duplicate tasks can then cause partition skew.
    """

    clients: Clients
    max_concurrent_calls: int | None = None
    threads_per_task: int = 8
    max_attempts: int = MAX_ATTEMPTS
    backoff_seconds: float = 0.0
    keep_calls: bool = False
    by_candidate: bool = False

    def __post_init__(self) -> None:
        if not self.clients:
            raise ValueError("The panel has no models")
        limits = (self.max_concurrent_calls, self.threads_per_task, self.max_attempts)
        if any(limit is not None and limit < 1 for limit in limits):
            raise ValueError("Limits on calls, threads and attempts must be at least 1")

    @property
    def models(self) -> Sequence[str]:
        return tuple(self.clients)

    def answer(self, tasks: DataFrame, prompt: Column) -> DataFrame:
        n_partitions, n_threads = self._parallelism(tasks.sparkSession)
        executor = PromptExecutor(
            dict(self.clients),
            n_threads,
            self.max_attempts,
            self.backoff_seconds,
            self.keep_calls,
        )
        # Pickle the package by value so it does not have to be installed on the executors.
        cloudpickle.register_pickle_by_value(termjury)
        # Marked nondeterministic so that the optimizer never evaluates it twice for a row.
        llm_udf = pandas_udf(
            executor.answer_batches, CALL_RESULT_SCHEMA
        ).asNondeterministic()
        candidate_cols = tasks.drop("llm_model").columns if self.by_candidate else []
        tasks = tasks.repartition(n_partitions, *candidate_cols)
        if "concept_set_id" in tasks.columns:
            # Prompts in a set share a prefix, so sorting by set greatly improves compression.
            tasks = tasks.sortWithinPartitions("concept_set_id", *candidate_cols)
        requests = tasks.withColumn("raw_llm_input", prompt)
        call_result = col("exchange")
        results = requests.withColumn(
            "exchange", llm_udf("llm_model", "raw_llm_input")
        ).withColumn(
            "exchange",
            call_result.withField("parsed", parse_reply(call_result["raw_llm_output"])),
        )
        if self.keep_calls:
            results = results.withColumn("calls", call_result["calls"])
        return _unpack_call_result(results)

    def for_sets(self, sets: DataFrame) -> Panel:
        return self

    def by_portion(self, sets: DataFrame) -> Callable[[int], Panel]:
        return lambda _: self

    def tasks_per_commit(self, spark: SparkSession) -> int:
        return math.prod(self._parallelism(spark)) * TASKS_PER_THREAD

    def _parallelism(self, spark: SparkSession) -> tuple[int, int]:
        """Return (partitions, threads each) closest to the limit, preferring more partitions."""
        cores = spark.sparkContext.defaultParallelism
        limit = self.max_concurrent_calls
        if limit is None:
            return max(shuffle_partitions(spark), cores), self.threads_per_task
        max_partitions = max(cores, limit // self.threads_per_task)
        thread_counts = range(1, min(self.threads_per_task, limit) + 1)
        return max(
            ((min(max_partitions, limit // n), n) for n in thread_counts), key=math.prod
        )


@dataclass(frozen=True)
class RecordedPanel:
    """Replays responses from the call log, using the same retry policy as live calls.

    If ``models`` is empty, it grades no new candidates but replays every model in the log.
    """

    calls: DataFrame
    models: Sequence[str] = ()

    def answer(self, tasks: DataFrame, prompt: Column) -> DataFrame:
        calls = self._own_calls()
        # Aggregate to one outcome per task first, so only its last reply enters the join.
        joined = spread_join(
            tasks, recorded_outcomes(calls).drop("attempts"), TASK_KEYS, "left"
        )
        unmatched_defaults = {"processing_error": NOT_RECORDED, "parse_success": False}
        filled = joined.fillna(dict.fromkeys(OUTCOME_COLUMNS, "") | unmatched_defaults)
        return filled.withColumn("raw_llm_input", prompt)

    def for_sets(self, sets: DataFrame) -> Panel:
        ids = sets.select("concept_set_id").distinct()
        return replace(
            self, calls=spread_join(self.calls, ids, ids.columns, "left_semi")
        )

    def by_portion(self, sets: DataFrame) -> Callable[[int], Panel]:
        calls = self._own_calls()
        calls = calls.select(
            *TASK_KEYS, "attempt", "call_id", "call_error", "raw_llm_output"
        )
        set_calls = spread_join(
            calls, sets.select("concept_set_id", "portion"), ["concept_set_id"]
        )
        staged_calls = FiledRows.of(set_calls, "calls", count_portions(sets))
        return lambda portion: replace(self, calls=staged_calls.read(portion))

    def tasks_per_commit(self, spark: SparkSession) -> None:
        return None

    def _own_calls(self) -> DataFrame:
        if not self.models:
            return self.calls
        return self.calls.where(col("llm_model").isin(list(self.models)))


@dataclass(frozen=True)
class ThriftyPanel:
    """Calls ``panel`` once per distinct prompt and model, using ``ledger`` as a response cache.

    Adds ``source``: ``stored`` for a cached success, ``called`` for a prompt's first task (ordered
    by set and concept), and ``shared`` for duplicate tasks that reuse its outcome.
    """

    panel: Panel
    ledger: DataFrame

    @property
    def models(self) -> Sequence[str]:
        return self.panel.models

    def answer(self, tasks: DataFrame, prompt: Column) -> DataFrame:
        cache_keys = ["llm_model", "prompt_digest"]
        keyed_tasks = tasks.withColumn("prompt_digest", digest(prompt))
        cached = self._stored_answers(cache_keys)
        sort_key = struct("concept_set_id", isnull("concept_id"), "concept_id")
        cache_misses = (
            keyed_tasks.groupBy(*cache_keys)
            .agg(min_by(struct(*tasks.columns), sort_key).alias("task"))
            .join(cached, cache_keys, "left_anti")
            .select("prompt_digest", "task.*")
        )
        fetched = self.panel.answer(cache_misses, prompt).select(
            *cache_keys, *OUTCOME_COLUMNS, struct(*PAIR_KEYS).alias("asked_for")
        )
        outcomes = materialize(fetched, "answers").unionByName(
            cached, allowMissingColumns=True
        )
        source = (
            when(col("asked_for").isNull(), "stored")
            .when(col("asked_for") == struct(*PAIR_KEYS), "called")
            .otherwise("shared")
        )
        return spread_join(keyed_tasks, outcomes, cache_keys, "left").select(
            *tasks.columns,
            source.alias("source"),
            prompt.alias("raw_llm_input"),
            *OUTCOME_COLUMNS,
        )

    def for_sets(self, sets: DataFrame) -> Panel:
        return replace(self, panel=self.panel.for_sets(sets))

    def by_portion(self, sets: DataFrame) -> Callable[[int], Panel]:
        panel_factory = self.panel.by_portion(sets)
        return lambda portion: replace(self, panel=panel_factory(portion))

    def tasks_per_commit(self, spark: SparkSession) -> int | None:
        return self.panel.tasks_per_commit(spark)

    def _stored_answers(self, cache_keys: Sequence[str]) -> DataFrame:
        other_cols = [name for name in OUTCOME_COLUMNS if name != "raw_llm_output"]
        return (
            self.ledger.where(col("parse_success") & col("raw_llm_output").isNotNull())
            .withColumn("prompt_digest", digest("raw_llm_input"))
            .groupBy(*cache_keys)
            .agg(F.min(struct("raw_llm_output", *other_cols)).alias("outcome"))
            .select(*cache_keys, "outcome.*")
        )


def recorded_outcomes(calls: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per logged task with ``attempts``, ``OUTCOME_COLUMNS`` and ``extra_aggs``."""
    slots = first_call_per_attempt("raw_llm_output").alias("slots")
    return play_slots(calls.groupBy(*TASK_KEYS).agg(slots, *extra_aggs))


def play_slots(tasks: DataFrame) -> DataFrame:
    """Replace each task's logged calls in ``slots`` with ``attempts`` and ``OUTCOME_COLUMNS``."""
    resolved = tasks.withColumn("exchange", resolve_attempts(col("slots"))).drop(
        "slots"
    )
    return _unpack_call_result(
        resolved.withColumn("attempts", col("exchange.attempts"))
    )


def _unpack_call_result(tasks: DataFrame) -> DataFrame:
    passthrough_cols = [name for name in tasks.columns if name != "exchange"]
    parsed = col("exchange.parsed")
    return tasks.withColumn("fields", extract_review_fields(parsed)).select(
        *passthrough_cols,
        "fields.*",
        *(f"exchange.{name}" for name in CALL_RESULT_COLUMNS),
        (parsed["status"] == VALID).alias("parse_success"),
    )
