"""Tests for the class-based language model against a pure-Python reference."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from termjury.llm import word_lookup
from termjury.llm.class_model import score_texts, train_class_model
from termjury.llm.exchange import find_best_classes, count_class_pairs, move_word
from termjury.llm.words import tokenize_whitespace
from tests.llm.corpus import collect_by_id, edge_case_documents, table
from tests.support import traffic

END_TOKEN = b""
POS_TAGS = ("det", "noun", "verb")


def random_sentence(rng):
    return " ".join(f"{tag}{rng.randrange(12)}" for tag in POS_TAGS * rng.randint(1, 5))


def tokens(text):
    return [*(text or "").encode().lower().split(), END_TOKEN]


def get_word_classes(model, words):
    class_by_hash = dict(
        zip(model.lexicon.words.tolist(), model.lexicon.classes.tolist())
    )
    words = [word for word in words if word != END_TOKEN]
    hashes = (
        tokenize_whitespace(pa.array([b" ".join(words).decode()]))
        .values.view(np.int64)
        .tolist()
    )
    rare_class = model.lexicon.n_classes + 1
    return {END_TOKEN: rare_class - 1} | {
        word: class_by_hash.get(key, rare_class) for word, key in zip(words, hashes)
    }


@pytest.fixture(scope="module")
def training():
    rng = random.Random(9)
    return [
        *enumerate(
            [*(random_sentence(rng) for _ in range(400)), "Éa éa seldom seldom", None]
        )
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return train_class_model(
        table(spark, training), n_classes=3, core_words=24, sweeps=2
    )


def test_exchange_clusters_core_and_non_core_words_by_pos_tag(model):
    classes_per_tag = [
        {
            get_word_classes(model, [word])[word]
            for word in (f"{tag}{n}".encode() for n in range(12))
        }
        for tag in POS_TAGS
    ]
    assert sorted(map(sorted, classes_per_tag)) == [[0], [1], [2]]


def test_scores_match_python_reference(spark, training, model):
    rows = [*training[-30:], *edge_case_documents()]
    counts = Counter(token for _, text in training for token in tokens(text))
    word_classes = get_word_classes(
        model, {*counts, *(token for _, text in rows for token in tokens(text))}
    )
    transitions = Counter(
        (word_classes[a], word_classes[b])
        for _, text in training
        for a, b in itertools.pairwise([END_TOKEN, *tokens(text)])
    )
    class_totals = Counter(map(word_classes.get, counts.elements()))
    class_sizes = Counter(map(word_classes.get, counts))
    class_sizes[4] += 1
    result = score_texts(table(spark, rows), model).collect()
    assert len(result) == len(rows)
    for row in result:
        doc_tokens = tokens(dict(rows)[row.doc_id])
        smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
        score = sum(
            math.log10(
                (transitions[word_classes[a], word_classes[b]] + 0.1)
                / (class_totals[word_classes[a]] + 0.5)
            )
            + math.log10(
                (counts[b] + 0.1)
                / (class_totals[word_classes[b]] + 0.1 * class_sizes[word_classes[b]])
            )
            for a, b in itertools.pairwise([END_TOKEN, *doc_tokens])
        )
        assert (row.n_tokens, row.n_known) == (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
        )
        base_score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in doc_tokens
        )
        assert row.base_score == pytest.approx(base_score)
        assert row.score == pytest.approx(score)
        assert row.perplexity == pytest.approx(10 ** (-score / len(doc_tokens)))


@pytest.mark.parametrize("sweeps", [1, 2])
def test_clustering_is_independent_of_lexicon_size(spark, training, sweeps):
    repetitive_text = " ".join(f"noun{n} noun{n} noun{n} once{n}" for n in range(12))
    train_docs = table(spark, [*training, (500, repetitive_text)])
    options = {"n_classes": 3, "core_words": 9, "sweeps": sweeps}
    full_lexicon_model = train_class_model(train_docs, **options)
    small_lexicon_model = train_class_model(train_docs, min_share=0.025, **options)
    assert (
        9
        < len(small_lexicon_model.lexicon.words)
        < len(full_lexicon_model.lexicon.words) - 9
    )
    assert (small_lexicon_model.transitions == full_lexicon_model.transitions).all()
    eval_docs = table(
        spark,
        [*training[-30:], (500, repetitive_text), (501, "unseen det1 unseen unseen")],
    )
    expected, scores = (
        collect_by_id(score_texts(eval_docs, model))
        for model in (full_lexicon_model, small_lexicon_model)
    )
    for doc_id, row in expected.items():
        assert tuple(scores[doc_id]) == pytest.approx(tuple(row))


def test_outperforms_unigram_baseline_on_held_out_text_unless_reversed(spark, model):
    text = " ".join(
        random_sentence(random.Random(seed)) for seed in range(1_000, 1_005)
    )
    scores = collect_by_id(
        score_texts(table(spark, [(1, text), (2, " ".join(text.split()[::-1]))]), model)
    )
    assert scores[1].score > scores[1].base_score + 5
    assert scores[2].score < scores[2].base_score - 5


def test_move_word_maximizes_log_likelihood():
    def log_likelihood(pair_counts):
        def n_log_n(counts):
            return (counts * np.log(np.maximum(counts, 1))).sum()

        return n_log_n(pair_counts) - 2 * n_log_n(pair_counts.sum(axis=1))

    rng = np.random.default_rng(0)
    token_ids = rng.zipf(1.5, 900) % 20
    classes = rng.integers(0, 4, 20)
    bigrams = np.zeros((20, 20))
    np.add.at(bigrams, (np.roll(token_ids, 1), token_ids), 1)
    off_diagonal = bigrams - np.diag(bigrams.diagonal())
    for word in range(20):
        assignments = (
            np.where(np.arange(20) == word, class_id, classes) for class_id in range(4)
        )
        candidate_counts = [
            count_class_pairs(bigrams, assignment, 4) for assignment in assignments
        ]
        pair_counts = count_class_pairs(bigrams, classes, 4)
        left_counts, right_counts = (
            np.bincount(classes, matrix[word], 4)
            for matrix in (off_diagonal.T, off_diagonal)
        )
        best_class = move_word(
            pair_counts,
            classes[word],
            left_counts,
            right_counts,
            bigrams[word, word],
            4,
        )
        assert (pair_counts == candidate_counts[best_class]).all()
        assert log_likelihood(pair_counts) == pytest.approx(
            max(map(log_likelihood, candidate_counts))
        )


def test_model_trained_on_empty_input_has_no_known_tokens(spark):
    model = train_class_model(table(spark, []))
    row = score_texts(table(spark, [(1, "a b")]), model).first()
    assert (model.n_tokens, row.n_tokens, row.n_known) == (0, 3, 0)
    assert row.base_score == pytest.approx(0) and row.score < 0
    assert score_texts(table(spark, []), model).collect() == []


def test_tail_words_are_not_shuffled_as_individual_rows(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rng = random.Random(3)
    rows = [(n, " ".join(random_sentence(rng) for _ in range(500))) for n in range(20)]
    docs = table(spark, rows)
    with traffic(spark) as metrics:
        model = train_class_model(docs, n_classes=3, min_share=0.5)
        scores = score_texts(docs, model).collect()
    assert len(model.lexicon.words) == 1
    assert sum(row.n_known for row in scores) == model.n_tokens > 50_000
    assert 0 < metrics["shuffled_rows"] < model.n_tokens / 20


def test_scores_are_independent_of_block_and_bucket_sizes(
    spark, training, model, monkeypatch, configure
):
    rows = [
        *training[-30:],
        *((500 + n, f"seldom éa new{n} det1 seldom") for n in range(60)),
    ]
    expected = collect_by_id(score_texts(table(spark, rows), model))
    monkeypatch.setattr(word_lookup, "WORDS_PER_BLOCK", 16)
    monkeypatch.setattr(word_lookup, "WORDS_PER_BUCKET", 1)
    configure({"spark.sql.files.maxRecordsPerFile": 2})
    scores = collect_by_id(score_texts(table(spark, rows), model))
    assert scores.keys() == expected.keys() and scores[500].n_known == 5
    for doc_id, row in expected.items():
        assert tuple(scores[doc_id]) == pytest.approx(tuple(row))


@pytest.mark.parametrize("n_tokens", [30, 20_000])
def test_find_best_classes_matches_per_word_moves(n_tokens):
    rng = np.random.default_rng(1)
    token_ids = rng.zipf(1.2, n_tokens) % 700
    classes = rng.integers(0, 8, 700)
    bigrams = np.zeros((700, 700))
    np.add.at(bigrams, (np.roll(token_ids, 1), token_ids), 1)
    pair_counts = count_class_pairs(bigrams, classes, 8)
    self_loops = bigrams.diagonal()
    off_diagonal = bigrams - np.diag(self_loops)
    word_stats = (
        classes,
        off_diagonal.T @ np.eye(8)[classes],
        off_diagonal @ np.eye(8)[classes],
        self_loops,
    )
    expected = [move_word(pair_counts.copy(), *stats, 6) for stats in zip(*word_stats)]
    assert find_best_classes(pair_counts, *word_stats, 6).tolist() == expected
