"""Tests for the CLI and for loading a study from a directory or a catalog database."""

import os
import shutil
from unittest.mock import patch

import pytest

from termjury import cli
from termjury.jobs import curation, planning, review
from termjury.sources.scratch import unique_name
from tests.support import TABLES, collect_row_counts


@pytest.fixture(autouse=True)
def build_session(spark):
    with patch.object(cli, "build_session", return_value=spark) as mock_build_session:
        yield mock_build_session


def test_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.all_jobs())


def test_options_are_parsed_as_job_parameter_types():
    parse = cli.build_parser().parse_args
    assert (
        parse(["review_conditions", "in", "--sets-per-commit", "7"]).sets_per_commit
        == 7
    )
    assert parse(["export_review_sheet", "in", "--models", "a", "b"]).models == [
        "a",
        "b",
    ]
    args = parse(
        ["review_condition", "in", "--deployments", "a=b=c", "--table-format", "delta"]
    )
    assert (args.deployments, args.table_format, args.endpoint) == (
        {"a": "b=c"},
        "delta",
        None,
    )
    with pytest.raises(SystemExit):
        parse(["review_with_hosted_models", "in"])


def test_conf_options_are_passed_to_spark_session(awkward_study, build_session, capsys):
    cli.main(["processed_sets", awkward_study, "--conf", "a.b=c=d", "--conf", "e=f"])
    build_session.assert_called_once_with(settings={"a.b": "c=d", "e": "f"})
    assert "concept_set_id" in capsys.readouterr().out


def test_rerun_on_named_table_is_idempotent(spark, awkward_study, tmp_path, caplog):
    study_path = os.path.relpath(awkward_study)
    command = ["review_selected_model", study_path, "--table", unique_name("results")]
    for output_dir in ("first", "second"):
        cli.main([*command, "--output", str(tmp_path / output_dir)])
    assert not spark.read.parquet(str(tmp_path / "first")).isEmpty()
    assert spark.read.parquet(str(tmp_path / "second")).isEmpty()
    assert "in-memory catalog" in caplog.text


def test_catalog_study_is_updated_in_place_only_when_requested(spark, awkward_study):
    database = unique_name("clinic")
    spark.sql(f"CREATE DATABASE {database}")
    for name in set(TABLES) - {"review_ledger"}:
        spark.catalog.createTable(
            f"{database}.{name}", f"{awkward_study}/{name}.parquet"
        )
    study_location = f"catalog:{database}"
    ledger_name = f"{database}.review_ledger"

    dry_run_df = review.review_by_name_match(spark, study_location)
    assert not dry_run_df.isEmpty() and not spark.catalog.tableExists(ledger_name)
    cli.main(["review_conditions", study_location, "--table", ledger_name])
    assert ("pending",) not in collect_row_counts(
        planning.plan_conditions(spark, study_location), "status"
    )
    assert not curation.consensus_scores(spark, study_location).isEmpty()


def test_missing_ledger_reads_as_empty_but_missing_study_raises(
    spark, awkward_study, tmp_path
):
    study_path = tmp_path / "study"
    with pytest.raises(FileNotFoundError):
        curation.consensus_scores(spark, str(study_path))
    shutil.copytree(
        awkward_study, study_path, ignore=shutil.ignore_patterns("review_ledger*")
    )
    assert ("stored",) not in collect_row_counts(
        planning.plan_conditions(spark, str(study_path)), "status"
    )


def test_review_preserves_extra_ledger_columns(spark, awkward_study, tmp_path):
    study_path = tmp_path / "study"
    shutil.copytree(
        awkward_study, study_path, ignore=shutil.ignore_patterns("review_ledger*")
    )
    ledger_df = spark.read.parquet(f"{awkward_study}/review_ledger.parquet")
    ledger_df.selectExpr("*", "true AS mentioned").write.parquet(
        f"{study_path}/review_ledger.parquet"
    )
    assert (
        review.review_conditions(spark, str(study_path)).filter("mentioned").count()
        == ledger_df.count()
    )
