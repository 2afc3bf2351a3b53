"""Tests for latent-space retrieval of synthetic benchmark items injected into documents."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from termjury.llm.decontamination import (
    find_contamination,
    flag_contaminated,
    longest_common_subsequence,
)
from termjury.llm.latent_space import (
    LatentSpace,
    Passages,
    fit_latent_space,
    hash_to_term_index,
)
from termjury.llm.words import tokenize_alphanumeric
from tests.llm.corpus import edge_case_documents, prose, replace_random_words, table

ITEMS_SCHEMA = pa.schema(
    {"item_id": pa.int64(), "text": pa.string(), "answer": pa.string()}
)


def collect_contaminated_pairs(docs_df, items_df, **options):
    return {
        row[:2] for row in find_contamination(docs_df, items_df, **options).collect()
    }


@given(
    st.lists(st.integers(0, 4), max_size=70), st.lists(st.integers(0, 4), max_size=30)
)
def test_lcs_length_matches_dynamic_programming_reference(first, second):
    row = [0] * (len(second) + 1)
    for a in first:
        prev_row, row = row, [0]
        for i, b in enumerate(second):
            row.append(prev_row[i] + 1 if a == b else max(prev_row[i + 1], row[-1]))
    assert longest_common_subsequence(first, second) == row[-1]


def test_singular_values_approximate_exact_svd(spark):
    rng = random.Random(10)
    texts = [
        " ".join(f"t{n % 4}w{rng.randrange(12)}" for _ in range(60)) for n in range(200)
    ]
    space = fit_latent_space(
        table(spark, enumerate(texts)), rank=4, oversampling=32, n_terms=512
    )
    passages = Passages(tokenize_alphanumeric(pa.array(texts)), overlapping=False)
    terms = hash_to_term_index(passages.joined(passages.halves), 512)
    matrix = np.array([np.bincount(row, minlength=512) for row in terms])
    used_mask = matrix[:, 1:].any(axis=0)
    doc_freqs = (matrix[:, 1:][:, used_mask] > 0).mean(axis=0)
    assert space.idf[1:][used_mask] == pytest.approx(np.log1p(1 / doc_freqs))
    exact = np.linalg.svd(matrix * space.idf, compute_uv=False)
    assert space.singular_values == pytest.approx(exact[:4], rel=0.03)
    assert space.basis.T @ space.basis == pytest.approx(np.eye(4), abs=1e-4)


def test_finds_copies_paraphrases_and_excerpts_without_false_positives(spark):
    rng = random.Random(11)
    items = [prose(rng, rng.randint(10, 70)) for _ in range(40)]
    perturbations = [
        lambda words: words,
        lambda words: [f"{word.upper()}!," for word in words],
        lambda words: replace_random_words(rng, words, len(words) // 5),
        lambda words: [
            f"{word} um" if i % 7 == 3 else word for i, word in enumerate(words)
        ],
        lambda words: words[-20:],
    ]
    rows, expected = edge_case_documents(), set()
    for doc_id in range(900):
        words = prose(rng, rng.randint(0, 400))
        pos = rng.choice([0, len(words), rng.randint(0, len(words))])
        if doc_id < 200:
            words[pos:pos] = perturbations[doc_id // 40](items[doc_id % 40])
            expected.add((doc_id, doc_id % 40))
        elif doc_id < 240:
            words[pos:pos] = items[doc_id % 40][::-1]
        rows.append((doc_id, " ".join(words)))
    docs_df = table(spark, rows)
    benchmark_df = table(spark, [*enumerate(map(" ".join, items))] * 2, ITEMS_SCHEMA)
    space = fit_latent_space(docs_df)
    assert collect_contaminated_pairs(docs_df, benchmark_df, space=space) == expected
    assert (
        collect_contaminated_pairs(
            docs_df, benchmark_df.drop("answer"), space=space, block_bytes=4_000
        )
        == expected
    )


def test_finds_short_items_in_heavily_duplicated_corpus(spark):
    rng = random.Random(12)
    items = [prose(rng, 6 + n % 10, "item") for n in range(60)]
    rows = [
        (n, " ".join(prose(rng, rng.randint(0, 90)) + items[n % 60] + prose(rng, 40)))
        for n in range(300)
    ]
    duplicate_text = lit(" ".join(prose(rng, 3_000))).alias("text")
    duplicates_df = spark.range(1_000, 3_000).select(
        col("id").alias("doc_id"), duplicate_text
    )
    docs_df = table(spark, rows).select("doc_id", "text").union(duplicates_df)
    benchmark_df = table(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    assert collect_contaminated_pairs(docs_df, benchmark_df) == {
        (n, n % 60) for n in range(300)
    }


def test_checks_shared_ngrams_when_embeddings_are_zero(spark):
    zero_space = LatentSpace(
        np.ones(64, np.float32), np.zeros((64, 2), np.float32), np.ones(2)
    )
    items_df = table(
        spark,
        [(1, "a b c d e f"), (2, "a b c p q r s t u v"), (3, "a b c")],
        ITEMS_SCHEMA,
    )
    texts = [
        "a b c d e f",
        "z " * 50 + "a b c z q r z t u z",
        "a b c",
        "d e f",
        "f e d c b a",
    ]
    matches_df = find_contamination(
        table(spark, enumerate(texts), partitions=1), items_df, space=zero_space
    )
    assert {row[:4] for row in matches_df.collect()} == {
        (0, 1, 0.0, 1.0),
        (1, 2, 0.0, 0.7),
    }


def test_duplicates_do_not_displace_dominant_topic(spark):
    rng = random.Random(13)
    texts = [
        " ".join(f"t{rng.randrange(12)}" for _ in range(160)) for _ in range(3_000)
    ]
    texts += [" ".join(f"c{n}" for n in range(1_600))] * 1_000
    space = fit_latent_space(table(spark, enumerate(texts)), rank=1, oversampling=63)
    topic_terms = hash_to_term_index(
        tokenize_alphanumeric(pa.array(texts[:10])).values, len(space.idf)
    )
    assert np.linalg.norm(space.basis[np.unique(topic_terms)]) > 0.8


def test_flags_loose_paraphrase_only_when_answer_is_present(spark):
    question = "Which river flows through Vienna Budapest and Belgrade before it reaches the Black Sea?"
    paraphrase = "Name a river that passes Vienna Budapest plus Belgrade, ending in the Black Sea."
    background = " ".join(prose(random.Random(16), 20_000))
    texts = {
        1: f"{paraphrase} The Danube.",
        2: f"{paraphrase} No idea.",
        3: background,
        None: question,
    }
    docs_df = table(spark, texts.items())
    items_df = table(
        spark,
        [(None, question, "Danube"), (8, None, None), (9, "No idea", "")],
        ITEMS_SCHEMA,
    )
    flags_df = flag_contaminated(docs_df, find_contamination(docs_df, items_df)).drop(
        "n_items", "overlap"
    )
    assert dict(flags_df.collect()) == {1: True, 2: False, 3: False, None: True}


def test_empty_inputs_return_no_matches(spark):
    items_df = table(
        spark, [(1, "one two three four five six seven", None)], ITEMS_SCHEMA
    )
    assert collect_contaminated_pairs(table(spark, []), items_df) == set()
    assert (
        collect_contaminated_pairs(table(spark, [(1, None), (2, "...")]), items_df)
        == set()
    )
    assert (
        collect_contaminated_pairs(
            table(spark, [(1, "some words")]), table(spark, [], ITEMS_SCHEMA)
        )
        == set()
    )
