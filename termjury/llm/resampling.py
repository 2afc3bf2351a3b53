"""Select text that resembles a trusted sample using importance resampling (Xie et al., 2023).

Two bag-of-n-grams models are fitted on the same hashed features: a target model on the documents
labelled good and a raw model on all documents. A text's importance weight is its likelihood ratio
under the two models. Adding Gumbel noise to the log weights and taking the top k gives a weighted
sample without replacement.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, log, shiftrightunsigned, xxhash64

from termjury.llm.batches import Batches, portions, sum_arrays, select_texts
from termjury.llm.words import GOLDEN_GAMMA, Words, mix64, tokenize_whitespace
from termjury.operators.skew import running_total
from termjury.sources.scratch import materialize

# Pseudocount per bucket, in raw counts, that smooths the target model towards the raw model.
PRIOR_COUNT = 20

# Log weights of longer texts are normalized to this many words, so that length does not
# outweigh quality.
NOMINAL_WORDS = 128

# Word shape lookup: letters and digits map to "a", "A" or "0"; other characters map to themselves.
_CHAR_SHAPES = np.arange(256, dtype=np.uint64)
_CHAR_SHAPES[ord("a") : ord("z") + 1] = _CHAR_SHAPES[0x80:] = ord("a")
_CHAR_SHAPES[ord("A") : ord("Z") + 1] = ord("A")
_CHAR_SHAPES[ord("0") : ord("9") + 1] = ord("0")


def select_by_quality(
    docs: DataFrame,
    labels_df: DataFrame,
    *,
    size: int | None = None,
    buckets: int = 2**16,
    max_labels: int = 200_000,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``log_weight``, ``draw``, ``place`` and ``keep`` per row of ``docs``.

    ``labels_df`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad. Labels are downsampled
    deterministically to at most ``max_labels``; the raw model and the weights cover all documents.
    ``size`` rows are kept. It defaults to the number of rows at or above the weight threshold that
    best separates good from bad labels, or to all rows unless both classes are present.

    A text without words, such as a null one, has a null weight and is never kept. Labels containing
    nulls are ignored, and conflicting labels resolve to the lowest. Duplicate rows and null ids
    each get an output row, and extra columns are ignored.
    """
    label_sample = (
        labels_df.dropna(subset=["doc_id", "quality"])
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg((F.min(col("quality").cast("int")) > 0).alias("good"))
        .orderBy(xxhash64("doc_id", lit(seed)))
        .limit(max_labels)
        .toArrow()
    )
    target_ids = label_sample.filter(label_sample["good"])["doc_id"].to_numpy()
    weights_df = materialize(importance_weights(docs, target_ids, buckets), "weights")
    if size is None:
        sample_df = broadcast(docs.sparkSession.createDataFrame(label_sample))
        grouped_examples = weights_df.join(sample_df, "doc_id").groupBy(
            "doc_id", "good"
        )
        threshold = _find_best_threshold(
            grouped_examples.agg(F.min("log_weight").alias("log_weight"))
            .dropna()
            .toArrow()
        )
        size = weights_df.filter(col("log_weight") >= threshold).count()
    return gumbel_top_k(weights_df, size, seed)


def importance_weights(
    docs: DataFrame, target_ids: np.ndarray, n_buckets: int
) -> DataFrame:
    """Return ``doc_id`` and ``log_weight`` per row, fitting the target model on ``target_ids``."""
    texts_df, target_ids = select_texts(docs), np.sort(target_ids)

    def count_features(batches: Batches) -> np.ndarray:
        counts = np.zeros(2 * n_buckets, np.int64)
        for batch in portions(batches):
            words = tokenize_whitespace(batch["text"])
            doc_ids = batch["doc_id"].fill_null(0).to_numpy()
            is_target = target_ids.searchsorted(
                doc_ids, "right"
            ) > target_ids.searchsorted(doc_ids)
            is_target &= np.asarray(pc.is_valid(batch["doc_id"]))
            bin_indices = _hash_features(words, n_buckets) + np.repeat(
                is_target * n_buckets, words.sizes
            )
            counts += np.bincount(bin_indices.ravel(), minlength=2 * n_buckets)
        return counts

    other_counts, target_counts = sum_arrays(texts_df, count_features, (2, n_buckets))
    raw_counts = other_counts + target_counts
    scaled_target = (
        target_counts * (raw_counts.sum() / target_counts.sum())
        if target_counts.any()
        else raw_counts
    )
    log_ratio = np.log((scaled_target + PRIOR_COUNT) / (raw_counts + PRIOR_COUNT))

    def compute_log_weights(batches: Batches) -> Batches:
        for batch in portions(batches):
            words = tokenize_whitespace(batch["text"])
            word_scores = log_ratio[_hash_features(words, n_buckets)].sum(axis=0)
            doc_scores = np.bincount(words.owners, word_scores, len(batch))
            log_weights = (
                doc_scores * NOMINAL_WORDS / np.maximum(words.sizes, NOMINAL_WORDS)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "log_weight": pa.array(log_weights, mask=words.sizes == 0),
                }
            )

    return texts_df.mapInArrow(compute_log_weights, "doc_id long, log_weight double")


def gumbel_top_k(weights_df: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Add the noisy log weight ``draw``, its descending rank ``place``, and a ``keep`` flag.

    The top ``size`` rows are kept. The noise depends only on ``doc_id`` and ``seed``, so task
    retries are deterministic. Ranks are computed over ranges of draws, one task per range.
    """
    random_bits = shiftrightunsigned(xxhash64(lit("gumbel"), lit(seed), "doc_id"), 12)
    noise = -log(-log((random_bits + 0.5) / 2**52))
    perturbed_df = weights_df.select(
        "doc_id", "log_weight", (col("log_weight") + noise).alias("draw")
    )
    ranked_df = running_total(
        perturbed_df, lit(1), "place", [col("draw").desc(), "doc_id"]
    )
    return ranked_df.withColumn(
        "keep", (col("place") <= size) & col("draw").isNotNull()
    )


def _hash_features(words: Words, n_buckets: int) -> np.ndarray:
    """Return four feature buckets per word: word unigram and bigram, shape unigram and bigram.

    A shape encodes the first and last character class, the length, and whether the word repeats the
    previous one. Shapes capture all-caps text, symbol noise and repetition even for words too rare
    to have a count.
    """
    first_word_indices = words.bounds[:-1][words.sizes > 0]

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[first_word_indices] = 0
        return shifted

    shapes = _CHAR_SHAPES[words.data[words.starts]] << np.uint64(8)
    shapes |= _CHAR_SHAPES[words.data[words.starts + words.lengths - 1]] << np.uint64(
        16
    )
    shapes |= (np.minimum(words.lengths, 12) // 3 * 2).view(np.uint64)
    shapes = mix64(shapes + (words.values == lag(words.values)))
    ngrams = np.stack(
        [
            ngram
            for x in (words.values, shapes)
            for ngram in (x, (lag(x) + GOLDEN_GAMMA) * GOLDEN_GAMMA + x)
        ]
    )
    return (ngrams >> np.uint64(32)).view(np.int64) * n_buckets >> 32


def _find_best_threshold(examples: pa.Table) -> float:
    """Return the lowest log weight threshold that minimizes misclassified labels."""
    is_good = examples["good"].to_numpy()
    if is_good.all() or not is_good.any():
        return -np.inf
    unique_weights, inverse = np.unique(
        examples["log_weight"].to_numpy(), return_inverse=True
    )
    added_errors = np.cumsum(np.bincount(inverse, np.where(is_good, 1, -1)))[:-1]
    thresholds = np.append(-np.inf, (unique_weights[:-1] + unique_weights[1:]) / 2)
    return float(thresholds[np.append(0, added_errors).argmin()])
