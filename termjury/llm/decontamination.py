"""Detect documents that contain or paraphrase a benchmark item.

Candidates come from two sources: cosine similarity between document and item passages in a latent
space, and shared word n-grams, which work even for terms the space represents poorly. Each
candidate gives the item's expected offset in the document. The span at that offset is then
verified at the token level, by longest common subsequence and by looking for the item's answer.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from termjury.functions.common import null_to_empty
from termjury.llm.batches import Batches, portions, find_run_boundaries, select_texts
from termjury.llm.latent_space import (
    PASSAGE_WORDS,
    STRIDE,
    LatentSpace,
    Passages,
    TermVectors,
    fit_latent_space,
    row_norms,
    hash_to_term_index,
)
from termjury.llm.words import Hashes, places, tokenize_alphanumeric, shingles
from termjury.operators.skew import spread_join
from termjury.sources.scratch import materialize

# Approximate size of each benchmark block sent to the tasks. Every block costs one corpus scan.
BLOCK_BYTES = 4 << 20

# Items without an answer are treated as cloze tests, with this many trailing words as the answer.
CLOZE_WORDS = 4

_QUERY_BATCH_SIZE = 1_024
_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "overlap": pa.float64(),
        "has_answer": pa.bool_(),
    }
)


@dataclass(frozen=True)
class MatchThresholds:
    """Thresholds for matching a document span to a benchmark item.

    A passage is a candidate if its similarity is at least ``cosine`` (scaled down for items shorter
    than a passage) and the surrounding words cover at least ``term_weight`` of the item passage's
    total IDF. Any shared n-gram of ``run_words`` words is also a candidate, regardless of
    similarity or weight.

    A candidate span matches if it contains a fraction ``overlap`` of the item's words in order, a
    fraction ``overlap_with_answer`` plus the answer, or ``excerpt_words`` consecutive item words.
    At least ``min_words`` common words are always required, so shorter items never match.
    """

    cosine: float = 0.45
    term_weight: float = 0.4
    overlap: float = 0.6
    overlap_with_answer: float = 0.4
    excerpt_words: int = 13
    min_words: int = 6
    run_words: int = 3


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    *,
    space: LatentSpace | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per matching (``doc_id``, ``item_id``) pair.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. Each result row has the
    maximum ``cosine`` and ``overlap`` and a ``has_answer`` flag. If omitted, ``space`` is fitted
    on ``docs``. Matching ignores case and punctuation, and null or empty texts never match. Rows
    with the same id, including null, are aggregated together. Other columns are ignored.
    """
    space = space or fit_latent_space(docs)
    texts = select_texts(docs)
    idf = space.idf
    term_vectors = space.term_vectors()

    def search_block(items: pa.Table) -> DataFrame:
        def search_partition(batches: Batches) -> Batches:
            searcher = None
            for batch in portions(batches):
                searcher = searcher or _BenchmarkSearcher(
                    items, idf, term_vectors, thresholds
                )
                yield pa.RecordBatch.from_pylist(
                    list(searcher.matches(batch)), _MATCH_SCHEMA
                )

        schema = "doc_id long, item_id long, cosine double, overlap double, has_answer boolean"
        return materialize(texts.mapInArrow(search_partition, schema), "contamination")

    matches = functools.reduce(
        DataFrame.union,
        map(search_block, _iter_benchmark_blocks(benchmark, block_bytes)),
    )
    max_exprs = (
        F.max(name).alias(name) for name in ("cosine", "overlap", "has_answer")
    )
    return matches.groupBy("doc_id", "item_id").agg(*max_exprs)


def flag_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and max ``overlap`` per row of ``docs``."""
    match_stats = matches.groupBy("doc_id").agg(
        count("*").alias("n_items"), F.max("overlap").alias("overlap")
    )
    return spread_join(
        docs.select("doc_id"), match_stats, ["doc_id"], "left", nulls_match=True
    ).select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        zeroifnull("overlap").alias("overlap"),
    )


def longest_common_subsequence(left: list[int], right: list[int]) -> int:
    """Return the LCS length, using the bit-parallel algorithm of Crochemore et al. (2001)."""
    position_masks = _build_position_masks(left)
    full_mask = unmatched = (1 << len(left)) - 1
    for token in right:
        hits = unmatched & position_masks.get(token, 0)
        unmatched = (unmatched + hits | unmatched - hits) & full_mask
    return len(left) - unmatched.bit_count()


def _build_position_masks(tokens: list[int]) -> dict[int, int]:
    masks = {}
    for i, token in enumerate(tokens):
        masks[token] = masks.get(token, 0) | 1 << i
    return masks


def _has_common_ngram(left: list[int], right: list[int], n: int) -> bool:
    def iter_ngrams(tokens: list[int]) -> Iterator[tuple]:
        return zip(*(tokens[offset:] for offset in range(n)), strict=False)

    return not set(iter_ngrams(left)).isdisjoint(iter_ngrams(right))


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    answer = null_to_empty("answer") if "answer" in benchmark.columns else lit("")
    items = benchmark.select(
        col("item_id").cast("long"),
        null_to_empty("text").alias("text"),
        answer.alias("answer"),
    ).distinct()
    total_bytes = items.agg(F.sum(octet_length(concat("text", "answer")) + 64)).first()[
        0
    ]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    for block_id in range(num_blocks):
        yield items.where(
            pmod(xxhash64(*items.columns), num_blocks) == block_id
        ).toArrow()


class _NgramIndex:
    """Inverted index from n-grams of ``width`` words to their positions in a block of items."""

    def __init__(self, items: Hashes, width: int) -> None:
        ngrams = shingles(items, width)
        order = ngrams.values.argsort(kind="stable")
        self.width = width
        self.index = pd.Index(ngrams.values[order]).unique()
        self.bounds = find_run_boundaries(ngrams.values[order])
        self.places = np.column_stack([ngrams.owners, places(ngrams.sizes)])[order]

    def shared(self, tokens: Hashes) -> Iterator[tuple[int, int, int, int]]:
        """Yield (document, document offset, item, item offset) for each shared n-gram."""
        ngrams = shingles(tokens, self.width)
        entries = self.index.get_indexer(ngrams.values)
        hits = np.flatnonzero(entries >= 0)
        doc_indices = ngrams.bounds.searchsorted(hits, "right") - 1
        matches = np.column_stack(
            [doc_indices, hits - ngrams.bounds[doc_indices], entries[hits]]
        )
        for doc, doc_pos, entry in matches.tolist():
            for item, item_pos in self.places[
                self.bounds[entry] : self.bounds[entry + 1]
            ].tolist():
                yield doc, doc_pos, item, item_pos


class _BenchmarkSearcher:
    """Searches documents for one block of items, using an n-gram index and passage embeddings."""

    def __init__(
        self,
        items: pa.Table,
        idf: np.ndarray,
        table: TermVectors,
        thresholds: MatchThresholds,
    ) -> None:
        self.evidence = thresholds
        self.ids = items["item_id"].to_pylist()
        self.items = tokenize_alphanumeric(items["text"].combine_chunks())
        self.answers = tokenize_alphanumeric(items["answer"].combine_chunks())
        self.runs = _NgramIndex(
            self.items, min(thresholds.run_words, thresholds.min_words)
        )
        self.table = table
        self.queries = Passages(self.items)
        self.words = self.queries.joined(self.queries.halves)
        self.weights = idf[hash_to_term_index(self.words, len(idf))]
        # Expected cosine similarity when a passage contains every word of a shorter one.
        lengths = np.maximum(np.count_nonzero(self.words, axis=1), thresholds.min_words)
        self.reach = np.sqrt(lengths / PASSAGE_WORDS).astype(np.float32)
        vectors = np.vstack(
            [table.levels[:0], *dict(self.queries.project(table)).values()]
        )
        self.columns = np.ascontiguousarray(
            vectors.T / (row_norms(vectors) * self.reach)
        )

    def matches(self, docs: pa.RecordBatch) -> Iterator[dict]:
        tokens = tokenize_alphanumeric(docs["text"])
        for doc, item, cosine, result in self._verdicts(tokens, Passages(tokens)):
            ids = {"doc_id": docs["doc_id"][doc].as_py(), "item_id": self.ids[item]}
            yield {**ids, "cosine": min(cosine, 1.0), **result}

    def _verdicts(self, tokens: Hashes, passages: Passages) -> Iterator[tuple]:
        """Yield (document, item, cosine, result) for each span that passes verification."""
        span_scores = {}
        for doc, item, start, cosine in self._candidates(passages):
            span_scores[doc, item, start] = max(
                cosine, span_scores.get((doc, item, start), 0)
            )
        for (doc, item, start), cosine in span_scores.items():
            if result := self._check(tokens.of(doc), item, start):
                yield doc, item, cosine, result
        checked_spans = set(span_scores)
        for doc, doc_pos, item, item_pos in self.runs.shared(tokens):
            if (span := (doc, item, doc_pos - item_pos)) in checked_spans:
                continue
            checked_spans.add(span)
            if result := self._check(tokens.of(doc), item, doc_pos - item_pos):
                pair = passages.holding(doc, doc_pos), self.queries.holding(
                    item, item_pos
                )
                yield doc, item, self._cosine(passages, *pair), result

    def _cosine(self, passages: Passages, passage: int, query: int) -> float:
        first = passages.first[passage]
        levels = self.table.levels
        terms = hash_to_term_index(
            passages.halves[first : first + 2].reshape(1, -1), len(levels)
        )
        vectors = levels[terms].sum(axis=1, dtype=np.float32)
        return (
            vectors @ self.columns[:, query] / row_norms(vectors) * self.reach[query]
        ).item()

    def _candidates(self, passages: Passages) -> Iterator[tuple]:
        """Return candidates as (document, item, expected start offset in the document, cosine)."""
        similar_pairs = list(self._close_passages(passages))
        if not similar_pairs:
            return iter(())
        passage, query, cosine = map(np.concatenate, zip(*similar_pairs, strict=True))
        start = passages.start[passage] - self.queries.start[query]
        cosine *= self.reach[query]
        columns = passages.text[passage], self.queries.text[query], start, cosine
        has_enough_terms = self._terms_agree(passages, passage, query)
        return zip(
            *(column[has_enough_terms].tolist() for column in columns), strict=True
        )

    def _close_passages(self, passages: Passages) -> Iterator[tuple]:
        """Yield (passage, item passage, cosine) arrays for pairs that meet the threshold."""
        for passage_offset, vectors in passages.project(self.table):
            vectors /= row_norms(vectors)[:, None]
            for query_offset in range(0, len(self.queries), _QUERY_BATCH_SIZE):
                cosines = (
                    vectors
                    @ self.columns[:, query_offset : query_offset + _QUERY_BATCH_SIZE]
                )
                hits = np.flatnonzero(cosines >= self.evidence.cosine)
                passage, query = np.divmod(hits, cosines.shape[1])
                yield passage + passage_offset, query + query_offset, cosines.take(hits)

    def _terms_agree(
        self, passages: Passages, passage: np.ndarray, query: np.ndarray
    ) -> np.ndarray:
        """Return whether each passage covers enough of its query's IDF weight.

        Each passage is extended by half a passage on either side.
        """
        rows = passages.first[passage, None] + np.arange(-1, 3)
        context = passages.halves.astype(np.uint32).take(rows, axis=0, mode="clip")
        context[passages.start[passage] == 0, 0] = 0
        context[passages.start.take(passage + 1, mode="wrap") == 0, -1] = 0
        query_tokens = self.words[query].T.astype(np.uint32, order="C")
        present = np.zeros(query_tokens.shape, bool)
        for token in np.ascontiguousarray(context.reshape(-1, 4 * STRIDE).T):
            present |= query_tokens == token
        weights = self.weights[query].T
        return (weights * present).sum(
            axis=0
        ) >= self.evidence.term_weight * weights.sum(axis=0)

    def _check(self, doc_tokens: np.ndarray, item: int, start: int) -> dict | None:
        item_tokens = self.items.of(item).tolist()
        thresholds = self.evidence
        answer = self.answers.of(item).tolist() or item_tokens[-CLOZE_WORDS:]
        pad = len(item_tokens) // 4 + STRIDE
        span = doc_tokens[
            max(start - pad, 0) : start + len(item_tokens) + len(answer) + pad
        ].tolist()
        lcs_length = longest_common_subsequence(item_tokens, span)
        has_answer = _has_common_ngram(answer, span, len(answer))
        overlap = lcs_length / len(item_tokens)
        if lcs_length >= thresholds.min_words and (
            overlap
            >= (thresholds.overlap_with_answer if has_answer else thresholds.overlap)
            or _has_common_ngram(item_tokens, span, thresholds.excerpt_words)
        ):
            return {"overlap": overlap, "has_answer": has_answer}
        return None
