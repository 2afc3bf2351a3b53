"""Tests for importance resampling on clean and deliberately corrupted synthetic text."""

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from termjury.llm.resampling import gumbel_top_k, select_by_quality
from tests.llm.corpus import collect_by_id, edge_case_documents, prose, table

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
CORRUPTIONS = [
    lambda words: [f"{word.upper()}!!" for word in words],
    lambda words: [f"{word} |" for word in words],
    lambda words: [word for word in words[:10] for _ in range(15)],
]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    texts = [prose(rng, rng.randint(20, 400)) for _ in range(600)]
    return [
        (n, " ".join(CORRUPTIONS[n % 3](words) if n % 5 == 0 else words))
        for n, words in enumerate(texts)
    ]


def test_classifies_held_out_documents_despite_label_noise(spark, rows):
    labels = [(n, int((n % 5 > 0) != (n % 67 == 66))) for n in range(300)]
    labels += [(None, 1), (1, None), (5, 1), (9_999, 1)]
    labels = table(spark, labels, LABELS_SCHEMA)
    predictions = collect_by_id(
        select_by_quality(table(spark, rows), labels, max_labels=250)
    )
    assert [n for n in range(300, 600) if predictions[n].keep != (n % 5 > 0)] == []


def test_sample_has_requested_size_and_is_independent_of_partitioning(spark, rows):
    labels_df = table(spark, [(n, 1) for n in range(1, 200, 5)], LABELS_SCHEMA)
    samples = [
        set(
            collect_by_id(
                select_by_quality(docs_df, labels_df, size=100).filter("keep")
            )
        )
        for docs_df in (table(spark, rows, partitions=count) for count in (1, 5))
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 100
    assert all(n % 5 for n in samples[0])


def test_samples_rows_in_proportion_to_weight(spark):
    weights_df = spark.range(40_000).select(
        col("id").alias("doc_id"), (col("id") % 2 * math.log(3)).alias("log_weight")
    )
    sampled_df = gumbel_top_k(weights_df, 1_000).filter("keep")
    assert sampled_df.agg(avg(col("doc_id") % 2)).first()[0] == pytest.approx(
        0.75, abs=0.04
    )


def test_keeps_all_non_blank_documents_when_labels_are_empty(spark):
    empty_labels_df = table(spark, [], LABELS_SCHEMA)
    result = select_by_quality(
        table(spark, edge_case_documents()), empty_labels_df
    ).collect()
    assert len(result) == len(edge_case_documents())
    assert {row[:2] for row in result if not row.keep} == {
        (-1, None),
        (-2, None),
        (-3, None),
    }
    assert select_by_quality(table(spark, []), empty_labels_df).collect() == []
