"""Tests that streams recover with exactly-once results after a stop or a crash between write and commit."""

from collections import Counter
from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, monotonically_increasing_id

from termjury.jobs import streams_sql
from termjury.jobs.study import JobContext
from termjury.operators.conditions import as_conditions
from termjury.sources.tables import BatchId
from termjury.streaming import calls as call_streams
from termjury.streaming import reviews
from termjury.streaming.replay import replay
from termjury.streaming.sinks import KeyedTable, StreamRun
from tests.support import (
    assert_same_rows,
    collect_row_counts,
    create_concepts_df,
    run_sql,
)

VALID_REPLIES = f"SELECT * FROM ({streams_sql.ROUTED_REPLIES}) WHERE status = 'valid'"

# Stream name -> (input dataset, function that starts the query, SQL for the expected output).
STREAMS = {
    "replies": (
        "calls",
        lambda context, stream_df, table, run: call_streams.route_replies(
            stream_df, table, context.table(f"{table.name}_rejected", ""), run
        ),
        VALID_REPLIES,
    ),
    "outcomes": (
        "calls",
        lambda context, stream_df, table, run: call_streams.track_outcomes(
            stream_df, table, run
        ),
        streams_sql.CURRENT_OUTCOMES,
    ),
    "health": (
        "calls",
        lambda context, stream_df, table, run: call_streams.track_health(
            stream_df, table, run
        ),
        streams_sql.CALL_HEALTH,
    ),
    "progress": (
        "calls",
        lambda context, stream_df, table, run: call_streams.track_progress(
            stream_df, context.concepts, context.aliases, table, run
        ),
        streams_sql.TASK_PROGRESS,
    ),
    "candidates": (
        "concepts",
        lambda context, stream_df, table, run: reviews.queue_candidates(
            stream_df, context.ledger, table, run
        ),
        streams_sql.QUEUED_CANDIDATES,
    ),
    "verdicts": (
        "ledger",
        lambda context, stream_df, table, run: reviews.track_verdicts(
            stream_df, table, run
        ),
        streams_sql.VERDICTS,
    ),
}


def crash_before_commit(start_query) -> None:
    """Fail the query after it writes its next micro-batch but before Spark commits it."""
    original_for_each_batch = StreamRun.for_each_batch

    def failing_for_each_batch(run, stream_df, mode, write_batch):
        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise OSError("power cut")

        return original_for_each_batch(run, stream_df, mode, write_and_crash)

    with (
        patch.object(StreamRun, "for_each_batch", failing_for_each_batch),
        pytest.raises(StreamingQueryException, match="power cut"),
    ):
        start_query().awaitTermination()


@pytest.mark.parametrize("name", STREAMS)
def test_replayed_batch_does_not_lose_or_duplicate_rows(
    spark, awkward_study, table, tmp_path, name
):
    source_name, query_factory, expected_sql = STREAMS[name]
    context = JobContext(spark, awkward_study)
    input_path = str(tmp_path / "inbox")
    source_df = getattr(context, source_name)
    in_first_batch = monotonically_increasing_id() < source_df.count() / 2

    def start_query():
        stream_df = spark.readStream.schema(source_df.schema).parquet(input_path)
        return query_factory(
            context, stream_df, table, StreamRun(str(tmp_path / "checkpoint"))
        )

    source_df.filter(in_first_batch).write.parquet(input_path)
    start_query().awaitTermination()
    initial_counts = collect_row_counts(table.read())
    source_df.filter(~in_first_batch).write.mode("append").parquet(input_path)
    crash_before_commit(start_query)
    start_query().awaitTermination()
    assert initial_counts and initial_counts != collect_row_counts(table.read())
    assert_same_rows(table.read(), run_sql(awkward_study, expected_sql))


def test_replayed_conditions_batch_does_not_repeat_model_calls(
    spark, calls, table, tmp_path
):
    concepts_df = create_concepts_df(spark, {1: [1, 2], 2: [3]})
    input_path = str(tmp_path / "inbox")
    condition_rows = [
        {"concept_set_id": n, "name": name} for n, name in zip([1, 1, 2], "abc")
    ]
    conditions_df = as_conditions(spark, condition_rows)

    def start_query():
        stream_df = spark.readStream.schema(conditions_df.schema).parquet(input_path)
        run = StreamRun(str(tmp_path / "checkpoint"))
        return reviews.review_submissions(
            stream_df, concepts_df, calls.panel(), "R", table, run
        )

    conditions_df.filter("ordinal = 0").write.parquet(input_path)
    crash_before_commit(start_query)
    assert len(calls.take()) == 2
    conditions_df.filter("ordinal > 0").write.mode("append").parquet(input_path)
    start_query().awaitTermination()
    assert len(calls.take()) == 1
    assert collect_row_counts(table.read(), "concept_set_id", "condition") == {
        (1, "a"): 2,
        (2, "c"): 1,
    }


def test_keyed_table_compaction_drops_superseded_changes(spark, table):
    keyed_table = KeyedTable(table, ["id"], compact_every=3)
    for batch_number in (0, 1, 2, 2, 3):
        updates_df = spark.range(batch_number, batch_number + 2).withColumn(
            "version", lit(batch_number)
        )
        keyed_table.upsert(updates_df, BatchId("writer", batch_number))
    assert collect_row_counts(table.read()) == Counter(
        [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)]
    )
    assert spark.table(f"{table.name}_changes").count() == 6


def test_keyed_table_rejects_stream_with_different_checkpoint(spark, table):
    keyed_table = KeyedTable(table, ["id"])
    keyed_table.upsert(spark.range(1), BatchId("old", 7))
    with pytest.raises(ValueError, match="another stream"):
        keyed_table.upsert(spark.range(1), BatchId("new", 0))


def get_last_batch_plan(spark, data_dir, stream_name, table, capsys) -> list[str]:
    context = JobContext(spark, data_dir)
    stream_df, run = replay(context.calls, batches=1)
    query = STREAMS[stream_name][1](context, stream_df, table, run)
    query.awaitTermination()
    query.explain()
    return capsys.readouterr().out.splitlines()


def test_outcomes_state_store_excludes_raw_replies(spark, awkward_study, table, capsys):
    plan = "".join(get_last_batch_plan(spark, awkward_study, "outcomes", table, capsys))
    stateful_plan, _, scan_plan = plan.rpartition("Exchange")
    assert "StateStoreSave" in stateful_plan
    assert "raw_llm_output" in scan_plan and "raw_llm_output" not in stateful_plan


def test_bucketed_members_are_not_shuffled_per_batch(
    spark, awkward_study, table, capsys, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = get_last_batch_plan(spark, awkward_study, "progress", table, capsys)
    calls_scan_index, members_scan_index = (
        i for i, line in enumerate(plan) if "FileScan" in line
    )
    assert "Bucketed: true" in plan[members_scan_index]
    assert not any("Exchange" in line for line in plan[calls_scan_index:])


def test_replay_emits_multiple_batches_and_restores_session_config(spark, configure):
    configure({"spark.sql.shuffle.partitions": 1_000})
    batches, original_conf = [], spark.conf.getAll
    stream_df, run = replay(spark.range(90, numPartitions=1), batches=3)
    query = replace(run, interval="100 milliseconds").for_each_batch(
        stream_df.distinct(),
        "append",
        lambda batch_df, _: batches.append(collect_row_counts(batch_df)),
    )
    query.processAllAvailable()
    query.stop()
    assert sorted(map(len, batches)) == [26, 32, 32]
    assert sum(batches, Counter()) == Counter(zip(range(90)))
    state_operator = query.recentProgress[0].stateOperators[0]
    assert state_operator.numShufflePartitions == spark.sparkContext.defaultParallelism
    assert any(metric.startswith("rocksdb") for metric in state_operator.customMetrics)
    assert spark.conf.getAll == original_conf
