"""A class-based bigram language model (Brown et al., 1992), trained and applied on Spark.

P(word | previous word) = P(class | previous class) P(word | class). Text is split on ASCII
whitespace with A-Z lowercased, and one end token is appended per text.

Every word is counted and has its own emission probability. Words with enough occurrences are
clustered by context, and all others share the rare-word class. The most frequent words form a
size-bounded lexicon that is shipped with each task. Counts and classes for the remaining words (the
tail) stay in a table and are looked up in bulk for blocks of texts.
Words are identified by 64-bit hashes, so collisions are unlikely even with a billion words.
"""

import dataclasses
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from termjury.llm.batches import (
    Batches,
    portions,
    sum_arrays,
    iter_value_counts,
    select_texts,
)
from termjury.llm.exchange import (
    find_best_classes,
    count_class_pairs,
    run_exchange_clustering,
)
from termjury.llm.packing import pack_array, packed_sizes, unpack_column
from termjury.llm.word_contexts import Cells, gather_contexts, read_contexts
from termjury.llm.word_lookup import lookup_words, read_values
from termjury.llm.words import Hashes, sizes_to_offsets, tokenize_whitespace
from termjury.sources.scratch import materialize

_END_TOKEN = 0
_TAIL_SCHEMA = "words binary, before binary, after binary"


@dataclass(frozen=True)
class Lexicon:
    """Hashes of the frequent words in descending count order, followed by the end token.

    ``counts`` and ``classes`` have one extra entry that represents any rare word. The end token
    and rare words use the two classes after the ``n_classes`` learned ones. A tail word is treated
    as rare unless a sweep has assigned it a class.
    """

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    n_classes: int

    def read(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, Hashes, np.ndarray]]:
        """Yield each chunk of rows with its tokens and their lexicon indices (-1 for the tail)."""
        index = pd.Index(self.words)
        for batch in portions(batches):
            tokens = _tokenize(batch["text"])
            yield batch, tokens, index.get_indexer(tokens.values)


@dataclass(frozen=True)
class ClassModel:
    """A trained model: word counts, class assignments and class transition counts.

    ``word_counts`` has ``word``, ``n`` and ``word_class``, which is null unless a sweep set it.
    """

    word_counts: DataFrame
    n_tokens: int
    n_types: int
    lexicon: Lexicon
    transitions: np.ndarray

    @property
    def width(self) -> int:
        """Context vector length: counts of preceding classes, following classes and repeats."""
        return 2 * len(self.transitions) + 1


def train_class_model(
    docs: DataFrame,
    *,
    n_classes: int = 32,
    core_words: int = 1_024,
    sweeps: int = 1,
    min_count: int = 5,
    min_share: float = 2**-21,
) -> ClassModel:
    """Train on each row's full ``text``, treating null as empty and counting duplicate rows.

    Words with at least ``min_count`` occurrences are clustered. Those that also make up at least
    ``min_share`` of all tokens (at most ``1 / min_share`` words) form the lexicon. Exchange
    clustering runs to convergence on the bigram counts of its top ``core_words`` words, one word at
    a time. Executors then reassign all other clustered words in ``sweeps`` parallel passes. Empty
    input produces a model with an empty vocabulary.
    """
    texts = select_texts(docs).select("text")
    word_counts = materialize(_count_words(texts), "word_counts")
    n_tokens, n_types = word_counts.agg(
        coalesce(F.sum("n"), lit(0)), F.count("*")
    ).first()
    cutoff = max(min_count, math.ceil(n_tokens * min_share))
    frequent = word_counts.where(
        (col("n") >= cutoff) | (col("word") == _END_TOKEN)
    ).toArrow()
    lexicon, transitions = _cluster_core(
        texts, _init_lexicon(frequent, n_classes), core_words
    )
    unassigned_df = word_counts.withColumn("word_class", lit(None).cast("long"))
    model = ClassModel(unassigned_df, n_tokens, n_types, lexicon, transitions)
    for sweep in range(sweeps):
        updates_df = _reassign_word_classes(
            texts, model, core_words, min_count, tail_has_classes=sweep > 0
        )
        assigned_df = materialize(
            word_counts.join(updates_df, "word", "left"), "word_classes"
        )
        lexicon = _update_classes(
            lexicon, assigned_df.where(col("n") >= cutoff).dropna().toArrow()
        )
        model = dataclasses.replace(model, word_counts=assigned_df, lexicon=lexicon)
        model = dataclasses.replace(model, transitions=_count_transitions(texts, model))
    return model


def score_texts(
    docs: DataFrame, model: ClassModel, *, smoothing: float = 0.1
) -> DataFrame:
    """Score each document with the language model.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.
    ``score`` is the log10 probability of the full text, and ``base_score`` is the unigram baseline.
    ``smoothing`` is added to every count, and all out-of-vocabulary words are treated as a single
    unseen rare word. Null or empty text consists of just the end token. There is one output row
    per input row, including duplicates and null ids; other columns are ignored.
    """
    lexicon = model.lexicon
    transitions = model.transitions + smoothing
    log_transitions = np.log10(transitions / transitions.sum(axis=1, keepdims=True))
    types_per_class = np.bincount(lexicon.classes)
    types_per_class[-1] += model.n_types - np.count_nonzero(lexicon.counts)
    tail_df = model.word_counts.where(
        col("n") < int(lexicon.counts[:-2].min(initial=2**62))
    )
    for word_class, count in tail_df.dropna().groupBy("word_class").count().collect():
        types_per_class[word_class] += count
        types_per_class[-1] -= count
    size = len(types_per_class)
    class_totals = model.transitions.sum(axis=0) + smoothing * np.maximum(
        types_per_class, 1
    )
    # All factors except the word count: the transition probability divided by the class total.
    log_factors = log_transitions - np.log10(class_totals)
    log_counts = np.append(np.log10(lexicon.counts[:-1] + smoothing), 0)

    def score_frequent(batches: Batches) -> Batches:
        for batch, tokens, indices in lexicon.read(batches):
            before, classes, tail_cols = _split_tail(lexicon, tokens, indices)
            scores = np.where(
                (classes < 0) | (before < 0), 0, log_factors[before, classes]
            )
            starts = tokens.bounds[:-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": tokens.sizes,
                    "n_known": np.add.reduceat(
                        np.sign(lexicon.counts[indices]), starts
                    ),
                    "log_counts": np.add.reduceat(log_counts[indices], starts),
                    "log_steps": np.add.reduceat(scores, starts),
                    **tail_cols,
                }
            )

    def score_tail(batches: Batches) -> Batches:
        for batch, values in read_values(batches, size - 1):
            counts, classes = np.divmod(values, size)
            before, after = _get_tail_neighbour_classes(batch, classes)
            scores = log_factors[before, classes] + np.where(
                after < 0, 0, log_factors[classes, after]
            )
            row_ids = np.repeat(np.arange(len(batch)), packed_sizes(batch["words"]))
            tail_sums = {
                "n_known": np.bincount(row_ids[counts > 0], minlength=len(batch)),
                "log_counts": np.bincount(
                    row_ids, np.log10(counts + smoothing), len(batch)
                ),
                "log_steps": np.bincount(row_ids, scores, len(batch)),
            }
            totals = {
                name: batch[name].to_numpy() + delta
                for name, delta in tail_sums.items()
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", "n_tokens")} | totals
            )

    schema = (
        "doc_id long, n_tokens long, n_known long, log_counts double, log_steps double"
    )
    lookup_df = model.word_counts.select("word", col("n") * size + _word_class(size))
    partial_df = lookup_words(
        select_texts(docs),
        score_frequent,
        f"{schema}, {_TAIL_SCHEMA}",
        lookup_df,
        model.n_types,
    )
    log_total = math.log10(model.n_tokens + smoothing * (model.n_types + 1))
    return (
        partial_df.mapInArrow(score_tail, schema)
        .select(
            "doc_id",
            "n_tokens",
            "n_known",
            (col("log_counts") - col("n_tokens") * log_total).alias("base_score"),
            (col("log_counts") + col("log_steps")).alias("score"),
        )
        .withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))
    )


def _tokenize(texts: pa.Array) -> Hashes:
    """Tokenize each text and append the end token, which also serves as the start token."""
    words = tokenize_whitespace(pc.ascii_lower(texts))
    values = np.insert(words.values.view(np.int64), words.bounds[1:], _END_TOKEN)
    return Hashes(values, sizes_to_offsets(words.sizes + 1))


def _word_class(size: int) -> Column:
    return coalesce("word_class", lit(size - 1))


def _split_tail(
    lexicon: Lexicon, tokens: Hashes, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, dict[str, pa.Array]]:
    """Return each token's previous and own class (-1 for the tail), plus ``_TAIL_SCHEMA`` columns.

    Transitions to or from a tail word are deferred until its class is looked up, so each text's
    tail words are packed with the classes of their left and right neighbours.
    """
    positions = np.flatnonzero(indices < 0)
    classes = lexicon.classes[indices]
    classes[positions] = -1
    bounds = positions.searchsorted(tokens.bounds)
    tail_cols = {
        "words": pack_array(tokens.values[positions], bounds),
        "before": pack_array(classes[positions - 1].astype(np.int16), bounds),
        "after": pack_array(classes[positions + 1].astype(np.int16), bounds),
    }
    return np.roll(classes, 1), classes, tail_cols


def _get_tail_neighbour_classes(
    batch: pa.RecordBatch, classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each tail word's previous and next class; next is -1 if a tail word follows."""
    before, after = (
        unpack_column([batch], side, np.int16) for side in ("before", "after")
    )
    return np.where(before < 0, np.roll(classes, 1), before), after


def _get_learned_classes(model: ClassModel) -> tuple[DataFrame, int]:
    """Return the word-to-class assignments made by sweeps, and their row count."""
    learned_df = model.word_counts.select("word", "word_class").dropna()
    return learned_df, learned_df.count()


def _count_words(texts: DataFrame) -> DataFrame:
    def count(batches: Batches) -> Batches:
        for words, counts in iter_value_counts(
            _tokenize(batch["text"]).values for batch in portions(batches)
        ):
            yield pa.record_batch({"word": words, "n": counts})

    return (
        texts.mapInArrow(count, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def _init_lexicon(frequent: pa.Table, n_classes: int) -> Lexicon:
    words = frequent["word"].to_numpy()
    counts = frequent["n"].to_numpy()
    order = np.lexsort([words, -counts])
    order = order[words[order] != _END_TOKEN]
    classes = np.full(len(order) + 2, n_classes + 1)
    classes[-2] = n_classes
    all_counts = np.append(counts[order], [counts[words == _END_TOKEN].sum(), 0])
    return Lexicon(np.append(words[order], _END_TOKEN), all_counts, classes, n_classes)


def _count_pairs(texts: DataFrame, lexicon: Lexicon, symbols: np.ndarray) -> np.ndarray:
    """Count symbol bigrams, where ``symbols`` maps each lexicon index to a symbol."""
    size = int(symbols.max()) + 1

    def count(batches: Batches) -> np.ndarray:
        pair_counts = np.zeros(size * size, np.int64)
        for _, _, indices in lexicon.read(batches):
            sequence = symbols[indices]
            np.add.at(pair_counts, np.roll(sequence, 1) * size + sequence, 1)
        return pair_counts

    return sum_arrays(texts, count, (size, size))


def _cluster_core(
    texts: DataFrame, lexicon: Lexicon, n_core: int
) -> tuple[Lexicon, np.ndarray]:
    n_classes = lexicon.n_classes
    n_core = min(n_core, len(lexicon.words) - 1)
    symbols = np.concatenate(
        [np.arange(n_core), lexicon.classes[n_core:] - n_classes + n_core]
    )
    bigrams = _count_pairs(texts, lexicon, symbols)
    initial_classes = np.append(
        np.arange(n_core) % n_classes, [n_classes, n_classes + 1]
    )
    converged_classes = run_exchange_clustering(bigrams, initial_classes, n_classes)
    classes = np.concatenate([converged_classes[:n_core], lexicon.classes[n_core:]])
    pair_counts = count_class_pairs(bigrams, converged_classes, n_classes + 2)
    return dataclasses.replace(lexicon, classes=classes), pair_counts


def _update_classes(lexicon: Lexicon, updates: pa.Table) -> Lexicon:
    classes = lexicon.classes.copy()
    indices = pd.Index(lexicon.words).get_indexer(updates["word"].to_numpy())
    classes[indices] = updates["word_class"].to_numpy()
    return dataclasses.replace(lexicon, classes=classes)


def _count_contexts(
    texts: DataFrame,
    model: ClassModel,
    n_core: int,
    min_count: int,
    tail_has_classes: bool,
) -> DataFrame:
    """Count the neighbouring classes of each clustered non-core word."""
    lexicon = model.lexicon
    size = len(model.transitions)
    end_index = len(lexicon.words) - 1

    def iter_neighbours(batches: Batches) -> Iterator[tuple]:
        for _, tokens, indices in lexicon.read(batches):
            positions = np.flatnonzero(
                (indices < 0) | (indices >= n_core) & (indices < end_index)
            )
            centres = Hashes(
                tokens.values[positions], positions.searchsorted(tokens.bounds)
            )
            for shift, offset in ((-1, 0), (1, size)):
                yield centres, tokens.values[positions + shift], indices[
                    positions + shift
                ], offset

    def emit_local_contexts(batches: Batches) -> Cells:
        for centres, neighbours, indices, offset in iter_neighbours(batches):
            is_repeat = centres.values == neighbours
            context_indices = np.where(
                is_repeat, 2 * size, offset + lexicon.classes[indices]
            )
            mask = np.where(
                is_repeat, offset == 0, (indices >= 0) | (not tail_has_classes)
            )
            yield centres.values[mask], context_indices[mask].astype(np.int16)

    def pack_tail_neighbours(batches: Batches) -> Batches:
        for centres, neighbours, indices, offset in iter_neighbours(batches):
            positions = np.flatnonzero((indices < 0) & (centres.values != neighbours))
            bounds = positions.searchsorted(centres.bounds)
            columns = (
                neighbours[positions],
                centres.values[positions],
                np.full(len(positions), offset, np.int16),
            )
            names = ["words", "centres", "sides"]
            yield pa.record_batch(
                [pack_array(column, bounds) for column in columns], names
            )

    def emit_tail_contexts(batches: Batches) -> Cells:
        for batch, classes in read_values(batches, size - 1):
            yield unpack_column([batch], "centres"), unpack_column(
                [batch], "sides", np.int16
            ) + classes

    sources = [(texts, emit_local_contexts)]
    if tail_has_classes:
        schema = "words binary, centres binary, sides binary"
        sources.append(
            (
                lookup_words(
                    texts, pack_tail_neighbours, schema, *_get_learned_classes(model)
                ),
                emit_tail_contexts,
            )
        )
    clustered_df = model.word_counts.where(col("n") >= min_count).select(
        "word", _word_class(size)
    )
    return gather_contexts(clustered_df, clustered_df.count(), sources)


def _reassign_word_classes(
    texts: DataFrame,
    model: ClassModel,
    n_core: int,
    min_count: int,
    tail_has_classes: bool,
) -> DataFrame:
    """Find the best ``word_class`` for each clustered non-core ``word``, holding others fixed."""
    pair_counts = model.transitions
    size = len(model.transitions)
    width = model.width
    n_classes = model.lexicon.n_classes

    def reassign(batches: Batches) -> Batches:
        for words, current_classes, contexts in read_contexts(batches, width):
            has_context = contexts.any(axis=1)
            counts = contexts[has_context]
            context_counts = counts[:, :size], counts[:, size:-1], counts[:, -1]
            best = find_best_classes(
                pair_counts, current_classes[has_context], *context_counts, n_classes
            )
            yield pa.record_batch({"word": words[has_context], "word_class": best})

    contexts_df = _count_contexts(texts, model, n_core, min_count, tail_has_classes)
    return contexts_df.mapInArrow(reassign, "word long, word_class long")


def _count_transitions(texts: DataFrame, model: ClassModel) -> np.ndarray:
    """Count class bigrams. A bigram with tail words is counted once, at its last tail word."""
    lexicon = model.lexicon
    size = len(model.transitions)

    def count_frequent(batches: Batches) -> Batches:
        pair_counts = np.zeros(size * size, np.int64)
        for batch, tokens, indices in lexicon.read(batches):
            before, classes, tail_cols = _split_tail(lexicon, tokens, indices)
            np.add.at(
                pair_counts,
                (before * size + classes)[(before >= 0) & (classes >= 0)],
                1,
            )
            yield pa.record_batch(tail_cols | {"pairs": pa.repeat(b"", len(batch))})
        # Emit the in-lexicon pair counts as an extra row so the texts are scanned only once.
        empty_tail_cols = dict.fromkeys(("words", "before", "after"), [b""])
        yield pa.record_batch(empty_tail_cols | {"pairs": [pair_counts.tobytes()]})

    def count(batches: Batches) -> np.ndarray:
        pair_counts = np.zeros(size * size, np.int64)
        for batch, classes in read_values(batches, size - 1):
            before, after = _get_tail_neighbour_classes(batch, classes)
            pair_counts += (
                unpack_column([batch], "pairs")
                .reshape(-1, len(pair_counts))
                .sum(axis=0)
            )
            np.add.at(pair_counts, before * size + classes, 1)
            np.add.at(pair_counts, (classes * size + after)[after >= 0], 1)
        return pair_counts

    partial_df = lookup_words(
        texts,
        count_frequent,
        f"{_TAIL_SCHEMA}, pairs binary",
        *_get_learned_classes(model),
    )
    return sum_arrays(partial_df, count, (size, size))
