"""Tests for the pipeline on a synthetic corpus with known cases, and for jobs on sample tables."""

import hashlib
import html
import random
import re
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from termjury.llm import jobs, jobs_sql
from termjury.sources.scratch import materialize
from tests.llm.corpus import (
    collect_by_id,
    edge_case_documents,
    prose,
    replace_random_words,
    table,
)
from tests.support import assert_same_rows

CLEAN = range(200)
JUNK = range(200, 240)
COPIES = range(240, 260)
LEAKS = range(260, 270)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rng = random.Random(15)
    items = [prose(rng, 30) for _ in LEAKS]
    texts = [prose(rng, rng.randint(150, 300)) for _ in CLEAN]
    texts += [[f"{word}###" for word in prose(rng, 100)] for _ in JUNK]
    texts += [replace_random_words(rng, texts[n % 7], n % 2) for n in COPIES]
    texts += [prose(rng, 90) + item + prose(rng, 50) for item in items]
    rows = [*enumerate(map(" ".join, texts)), *edge_case_documents()]
    table(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    labelled_ids = range(0, 240, 2)
    labels = {
        "doc_id": labelled_ids,
        "quality": [int(n in CLEAN) for n in labelled_ids],
    }
    pq.write_table(pa.table(labels), corpus_dir / "labels.parquet")
    benchmark = {"item_id": LEAKS, "text": list(map(" ".join, items))}
    pq.write_table(pa.table(benchmark), corpus_dir / "benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_removes_expected_rows_and_preserves_schema(spark, corpus):
    docs_df = spark.read.parquet(f"{corpus}/documents.parquet")
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, (JUNK, COPIES, LEAKS)
    ):
        filtered_df = materialize(stage(spark, docs_df, corpus), name)
        assert filtered_df.dtypes == docs_df.dtypes
        assert set(
            collect_by_id(docs_df.subtract(filtered_df).filter("doc_id >= 0"))
        ) == set(removed_ids)
        docs_df = filtered_df


def test_pipeline_tokenizes_retained_documents(spark, corpus):
    docs_by_id = collect_by_id(spark.read.parquet(f"{corpus}/documents.parquet"))
    result = collect_by_id(corpus_pipeline.run(spark, corpus))
    assert set(result) & set(range(300)) == set(CLEAN)
    for doc_id, row in result.items():
        assert (
            row.decoded_sha256
            == hashlib.sha256(docs_by_id[doc_id].text.encode()).hexdigest()
        )
        serialized_ids = " ".join(map(str, row.token_ids))
        assert row.ids_sha256 == hashlib.sha256(serialized_ids.encode()).hexdigest()


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, corpus, stage):
    assert stage(spark, table(spark, []), corpus).collect() == []


def test_extracts_article_text_from_sample_pages(spark, sample_study):
    texts = collect_by_id(jobs.page_texts(spark, sample_study), "page_id")
    for page in pq.read_table(f"{sample_study}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        expected = "\n".join(filter(None, blocks))
        assert (texts[page["page_id"]].text, texts[page["page_id"]].n_chars) == (
            expected,
            len(expected),
        )


def run_sql(query: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as conn:
        for name, arrow_table in tables.items():
            conn.register(name, arrow_table)
        return conn.sql(query).to_arrow_table()


def test_scores_sample_documents_with_ten_percent_holdout(spark, sample_study):
    documents = pq.read_table(f"{sample_study}/documents.parquet")
    held_out = [
        zlib.crc32(b"%d" % doc_id) % 10 == 0
        for doc_id in documents["doc_id"].to_pylist()
    ]
    folds = pa.table({"doc_id": documents["doc_id"], "held_out": held_out})
    scores_df = jobs.language_model_scores(spark, sample_study)
    expected = run_sql(jobs_sql.UNIGRAM_SCORES, documents=documents, folds=folds)
    assert_same_rows(scores_df.drop("score", "perplexity"), expected)
    assert (
        sum(
            row.score - row.base_score for row in scores_df.filter("held_out").collect()
        )
        > 0
    )


def test_archives_sample_pages_and_duplicates(spark, sample_study, tmp_path):
    pages = pa.concat_tables([pq.read_table(f"{sample_study}/pages.parquet")] * 2)
    pages = pages.set_column(0, "page_id", pa.array(range(len(pages))))
    pq.write_table(pages, tmp_path / "pages.parquet")
    expected = run_sql(jobs_sql.ARCHIVED_PAGES, pages=pages)
    assert_same_rows(jobs.archive_pages(spark, str(tmp_path)), expected)
