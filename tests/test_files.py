"""Tests for reading and writing CSV and JSON, using synthetic edge-case and malformed records."""

import json
import random
from collections import Counter

import pytest

from termjury import schemas
from termjury.reports.curation import review_sheet
from termjury.sources import exports
from termjury.sources.concept_exports import load_concept_exports
from termjury.sources.csv_files import write_csv
from tests.awkward import TEXTS
from tests.support import collect_row_counts, create_df, create_ledger_df

HEADER = ",".join(schemas.CONCEPTS.names)


@pytest.fixture
def folder(tmp_path):
    path = tmp_path / "in + out"
    path.mkdir()
    return path


@pytest.fixture
def load(spark, folder, new_table):
    table = new_table("concepts")
    quarantine = new_table("quarantine")
    return lambda: (
        load_concept_exports(spark, str(folder), table, quarantine),
        quarantine.read(),
    )


def make_edge_case_texts() -> list[str | None]:
    rng = random.Random(0)
    fragments = [
        *'",\\\n\r\t #\x00a',
        "\r\n",
        "null",
        "\\N",
        "\N{BYTE ORDER MARK}",
        "\N{MICROBE}",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(1, 5))) for _ in range(1_500)
    ]
    return [*TEXTS, *fragments, *random_texts, "long " * 100_000]


def test_csv_round_trip_preserves_edge_case_text(spark, folder, load):
    texts = make_edge_case_texts()
    rng = random.Random(1)
    rows = [(i, text, *rng.sample(texts, 3), 2**40) for i, text in enumerate(texts)]
    rows += [(None,) * 6, rows[0]]
    write_csv(
        create_df(spark, rows, schemas.CONCEPTS).repartition(3), str(folder), "append"
    )
    for _ in range(2):
        loaded_df, quarantined_df = load()
        assert collect_row_counts(loaded_df) == Counter(rows)
        assert quarantined_df.isEmpty()


def test_malformed_records_are_quarantined_with_raw_text(folder, load):
    malformed_records = [
        'x,"two\nlines",,,t,1',
        "2,short",
        "3,n,,,t,1,more",
        f"4.5,{'n' * 5_000},,,t,1",
    ]
    (folder / "a.csv").write_text(
        "\n".join([HEADER, "1,n,,,t,1", *malformed_records]) + "\n"
    )
    loaded_df, quarantined_df = load()
    assert collect_row_counts(loaded_df) == {(1, "n", None, None, "t", 1): 1}
    assert collect_row_counts(quarantined_df, "raw_record") == Counter(
        zip(malformed_records)
    )
    assert quarantined_df.first().source_file.endswith("in + out/a.csv")


def test_load_handles_reordered_columns_extra_columns_and_mixed_line_endings(
    folder, load
):
    (folder / "a.csv").write_text(f"{HEADER}\n1,one,,,t,10\n")
    reordered_header = (
        'note,type,"concept_set_id",ancestors,synonyms,concept_name,concept_id'
    )
    (folder / "b [1].csv").write_bytes(
        f"{reordered_header}\r\nhi,t,20,,,two,2\r\n".encode("utf-8-sig")
    )
    assert collect_row_counts(
        load()[0], "concept_id", "concept_name", "concept_set_id"
    ) == Counter([(1, "one", 10), (2, "two", 20)])


def test_load_handles_many_distinct_headers(folder, load):
    for i in range(101):
        (folder / f"{i}.csv").write_text(f"note{i},{HEADER}\nhi,{i},n,,,t,1\n")
    assert collect_row_counts(load()[0], "concept_id") == Counter(zip(range(101)))


def test_load_raises_on_missing_required_columns(folder, load):
    (folder / "a.csv").write_text(f"{HEADER}\n1,one,,,t,10\n")
    (folder / "b.csv").write_text("concept_id,concept_name,synonyms,concept_set_id\n")
    with pytest.raises(
        ValueError, match="b.csv lacks required columns: ancestors, type"
    ):
        load()


def test_load_reads_header_from_first_line_only(folder, load):
    (folder / "a.csv").write_text(f"1,one,,,t,10\n{HEADER}\n")
    with pytest.raises(ValueError, match=", ".join(schemas.CONCEPTS.names)):
        load()


def test_export_overwrites_previous_export_only_on_success(spark, folder):
    def create_requests_df(*rows):
        return create_df(spark, list(rows), schemas.REQUESTS)

    (folder / "notes.txt").write_text("not ours")
    with pytest.raises(FileNotFoundError):
        exports.read_requests(spark, str(folder))
    exports.write_requests(create_requests_df((1, 1, "old", 0.0, "p")), str(folder))
    rows = [(1, None, "a/b", 0.5, "line\r\n\x85end"), (1, 2, "007", 0.0, "")]
    exports.write_requests(create_requests_df(*rows), str(folder))
    with pytest.raises(Exception, match="lost"):
        failing_df = create_requests_df(*rows).selectExpr(
            "llm_model", "string(raise_error('lost')) AS prompt"
        )
        exports.write_requests(failing_df, str(folder))

    assert collect_row_counts(
        exports.read_requests(spark, str(folder), schemas.REQUESTS)
    ) == Counter(rows)
    lines = [
        line
        for part_file in folder.rglob("*.json")
        for line in part_file.read_bytes().splitlines()
    ]
    assert sorted(json.loads(line)["prompt"] for line in lines) == sorted(
        row[-1] for row in rows
    )
    assert list(
        folder.with_name(f"{folder.name}.history").glob(
            "*/replaced/llm_model=old/*.json"
        )
    )
    assert (folder / "notes.txt").exists()


def test_review_sheet_has_one_column_per_selected_model(spark):
    ledger_df = create_ledger_df(
        spark, [{"llm_model": "elm-1", "relevance_score": "4"}]
    )
    assert review_sheet(ledger_df, ["elm-1", "fir_2"]).columns[4:6] == [
        "score_elm",
        "score_fir",
    ]
    assert review_sheet(ledger_df, ["elm-1", "elm-2.5"]).first()[4:] == (4, None, "")
