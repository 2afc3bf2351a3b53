"""Helpers for building inputs and comparing results."""

import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termjury.schemas import CONCEPTS, LEDGER
from termjury.sources.scratch import unique_name

TABLES = (
    "concepts",
    "conditions",
    "model_panel",
    "rubrics",
    "review_ledger",
    "model_calls",
    "concept_links",
    "expert_decisions",
    "batch_requests",
    "batch_replies",
)


def create_df(
    spark: SparkSession, rows: list[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow to avoid starting Python workers on every action."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))


def create_concepts_df(
    spark: SparkSession, concept_sets: dict[int, list[int]]
) -> DataFrame:
    """Create a concepts DataFrame from each set's concept IDs, deriving names from the IDs."""
    rows = [
        (concept_id, f"term {concept_id}", None, None, "resolved_standard", set_id)
        for set_id, concept_ids in concept_sets.items()
        for concept_id in concept_ids
    ]
    return create_df(spark, rows, CONCEPTS)


def create_ledger_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a ledger DataFrame, filling omitted fields from a blank, successfully parsed row."""
    defaults = {**dict.fromkeys(LEDGER.names, ""), "concept_set_id": 1, "concept_id": 1}
    records = [{**defaults, "parse_success": True, **row} for row in rows]
    return create_df(spark, [tuple(row.values()) for row in records], LEDGER)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    )


@contextmanager
def traffic(spark: SparkSession) -> Iterator[Counter]:
    """Yield a Counter populated on exit with shuffle, I/O and memory metrics for the block's jobs."""
    sc = spark.sparkContext
    tag = unique_name("traffic")
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if sc.statusTracker().getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics["shuffled_rows"] += stage.shuffleWriteRecords()
            metrics["shuffled_bytes"] += stage.shuffleWriteBytes()
            metrics["read_rows"] += stage.inputRecords()
            metrics["written_bytes"] += stage.outputBytes()
            metrics["memory_bytes"] += stage.peakExecutionMemory()


def run_sql(study_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a study directory."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(study_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(query).to_arrow_table()


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a Counter of tuples, optionally selecting only the given columns."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_same_rows(df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match within float tolerance, ignoring row order."""
    actual = df.toArrow()
    assert _get_schema_signature(actual) == _get_schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_close, actual_row, expected_row)
        ), f"\n{actual_row}\n{expected_row}"


def _get_schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return got == wanted
