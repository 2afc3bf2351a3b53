"""Tests that catalog table writes are atomic and never delete existing data files."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from urllib.parse import unquote, urlsplit

import pytest
from pyspark.sql import DataFrameWriter

from termjury import Table
from termjury.sources import files
from termjury.sources.scratch import materialize, scratch_path, unique_name
from termjury.sources.tables import BatchId
from tests.support import collect_row_counts


def create_failing_df(spark):
    return spark.range(8, numPartitions=4).selectExpr(
        "if(id = 7, raise_error('lost'), id) AS id"
    )


def get_input_paths(df) -> list[Path]:
    return [Path(unquote(urlsplit(uri).path)) for uri in df.inputFiles()]


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_append_returns_new_rows_and_is_visible_in_catalog(spark, table):
    table.append(spark.range(2))
    assert ids(table.append(spark.range(5, 6))) == [5]
    assert ids(spark.table(table.name)) == [0, 1, 5]


def test_append_matches_columns_by_name_and_preserves_types(spark, table):
    table.append(spark.sql("SELECT 1 AS a, 'x' AS b"))
    table.append(spark.sql("SELECT true AS `c d`, 2L AS a"))
    assert table.read().dtypes == [("a", "int"), ("b", "string"), ("c d", "boolean")]
    assert collect_row_counts(table.read()) == Counter(
        [(1, "x", None), (2, None, True)]
    )


def test_append_rejects_lossy_cast(spark, table):
    table.append(spark.sql("SELECT 1 AS weight"))
    with pytest.raises(Exception, match="column weight cannot hold 0.7"):
        table.append(spark.sql("SELECT 0.7D AS weight"))
    assert collect_row_counts(table.read()) == {(1,): 1}


def test_append_is_idempotent_per_batch_id(spark, table):
    for batch_number in (0, 0, 1, 1):
        table.append(
            spark.range(batch_number, batch_number + 1), BatchId("writer", batch_number)
        )
    assert ids(table.read()) == [0, 1]


@pytest.mark.parametrize("change", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged(spark, table, change):
    with pytest.raises(Exception, match="lost"):
        change(table, create_failing_df(spark))
    assert not table.exists()
    table.append(spark.range(2))
    with pytest.raises(Exception, match="lost"):
        change(table, create_failing_df(spark))
    assert ids(table.read()) == [0, 1]


def test_unpublished_rows_are_not_visible(spark, table):
    table.append(spark.range(1))
    with patch.object(files, "publish", side_effect=OSError), pytest.raises(OSError):
        table.append(spark.range(5))
    assert ids(table.read()) == [0]


def test_replace_can_read_target_table_and_retains_old_files(spark, table):
    table.append(spark.range(4))
    old_files = get_input_paths(table.read())
    assert ids(table.replace(table.read().filter("id > 1"))) == [2, 3]
    assert ids(table.append(spark.range(1))) == [0]
    assert collect_row_counts(
        table.replace(table.read().selectExpr("string(id) AS s"))
    ) == Counter(zip("023"))
    assert all(path.exists() for path in old_files)


@pytest.mark.parametrize(
    "layout", [{}, {"partitionBy": "kind"}, {"format": "orc"}], ids=str
)
def test_externally_created_table_keeps_rows_and_is_only_converted_explicitly(
    spark, layout
):
    database = unique_name("clinic")
    spark.sql(f"CREATE DATABASE {database}")
    table = Table(spark, f"{database}.results")
    spark.range(2).selectExpr("id", "'old' AS kind").write.saveAsTable(
        table.name, **layout
    )
    if layout:
        with pytest.raises(ValueError, match="not be atomic"):
            table.append(spark.range(9))
        table.replace(table.read())
    table.append(spark.range(2, 3))
    table.append(spark.range(3, 4))
    assert collect_row_counts(table.read()) == Counter(
        [(0, "old"), (1, "old"), (2, None), (3, None)]
    )


def test_replace_rejects_view(spark, table):
    spark.sql(f"CREATE VIEW {table.name} AS SELECT 1 AS id")
    with pytest.raises(ValueError, match="a view"):
        table.replace(spark.range(3))
    assert ids(table.read()) == [1]


def test_failed_schema_change_rolls_back(spark, table):
    table.append(spark.range(2))
    with patch.object(Table, "_create", side_effect=OSError), pytest.raises(OSError):
        table.replace(spark.sql("SELECT 'x' AS other"))
    assert ids(table.read()) == [0, 1]


def test_append_after_start_from_leaves_source_files_unchanged(spark, table, tmp_path):
    source_dir = tmp_path / "source"
    spark.range(2).write.parquet(str(source_dir))
    source_files = sorted(source_dir.rglob("*"))
    table.start_from(str(source_dir), spark.range(0).schema)
    table.append(spark.range(0))
    assert set(get_input_paths(table.read())) <= set(source_files)
    table.append(spark.range(2, 3))
    assert ids(table.read()) == [0, 1, 2]
    assert sorted(source_dir.rglob("*")) == source_files


def test_read_falls_back_to_empty_only_for_missing_table(spark, new_table, tmp_path):
    schema = spark.range(0).schema
    assert new_table().read(if_absent=schema).isEmpty()

    unmounted_table = new_table()
    unmounted_table.append(spark.range(1))
    spark.sql(f"ALTER TABLE {unmounted_table.name} SET LOCATION '{tmp_path}/unmounted'")
    with pytest.raises(FileNotFoundError):
        unmounted_table.read(if_absent=schema)

    corrupt_table = new_table()
    get_input_paths(corrupt_table.append(spark.range(1)))[0].write_bytes(
        b"made-up damage"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        corrupt_table.read(if_absent=schema).collect()


def test_delta_tables_use_native_transactions(spark):
    table = Table(spark, "absent", format="delta")
    with patch.object(DataFrameWriter, "saveAsTable") as mock_save, patch.object(
        spark, "table"
    ):
        table.append(spark.range(1), BatchId("writer", 7))
        table.replace(spark.range(1))
    append_call, replace_call = mock_save.call_args_list
    assert append_call.args == ("absent", "delta", "append")
    assert append_call.kwargs == {
        "mergeSchema": "true",
        "txnAppId": "writer",
        "txnVersion": "7",
    }
    assert replace_call.args == ("absent", "delta", "overwrite")
    assert replace_call.kwargs == {"overwriteSchema": "true"}


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        checkpoint_dir in path.parents
        for path in get_input_paths(materialize(spark.range(3), "rows"))
    )


def test_scratch_path_falls_back_to_local_dir_only_in_local_mode():
    def create_fake_session(master):
        context = SimpleNamespace(
            master=master, applicationId="app", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(conf={}, sparkContext=context)

    assert scratch_path(create_fake_session("local[2]"), "rows").startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(create_fake_session("yarn"), "rows")
