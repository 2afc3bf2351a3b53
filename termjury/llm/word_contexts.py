"""Word-context co-occurrence counts for a vocabulary of any size.

Words are hash-partitioned into buckets, and counts are shuffled as a few packed arrays per bucket.
Each task aggregates one bucket at a time into a matrix with a row per word and a column per context.
"""

import functools
import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from termjury.llm.batches import Batches, find_run_boundaries
from termjury.llm.packing import (
    bucket_count,
    cogroup_by_key,
    partition_by_hash,
    coalesce_arrays,
    read_groups,
    unpack_column,
)

# Pairs of parallel arrays: word hashes and each word's cell (its column in the count matrix).
Cells = Iterator[tuple[np.ndarray, np.ndarray]]
Source = tuple[DataFrame, Callable[[Batches], Cells]]

_WORDS_PER_BUCKET = 8_192
_PACKED_SCHEMA = "bucket long, words binary, cells binary, counts binary"


def listed_cells(batches: Batches) -> Cells:
    """Read word hashes and cell indices from the first two columns of each batch."""
    return ((batch[0].to_numpy(), batch[1].to_numpy()) for batch in batches)


def gather_contexts(
    classes_df: DataFrame, n_words: int, sources: Iterable[Source]
) -> DataFrame:
    """Cogroup partial context counts with the vocabulary by bucket, for ``read_contexts``.

    ``classes_df`` holds the ``n_words`` vocabulary words and their classes.
    """
    n_buckets = bucket_count(classes_df, n_words, _WORDS_PER_BUCKET)

    def compute_partial_counts(
        df: DataFrame, extract_cells: Callable[[Batches], Cells]
    ) -> DataFrame:
        def count_partition(batches: Batches) -> Batches:
            for words, cells in coalesce_arrays(extract_cells(batches)):
                yield from _count_contexts(words, cells.astype(np.int16), n_buckets)

        return df.mapInArrow(count_partition, _PACKED_SCHEMA)

    contexts_df = functools.reduce(
        DataFrame.union, (compute_partial_counts(*source) for source in sources)
    )
    return cogroup_by_key(
        compute_partial_counts(classes_df, listed_cells), contexts_df, "bucket"
    )


def read_contexts(
    batches: Batches, n_contexts: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each bucket's vocabulary words, their classes, and ``n_contexts`` counts per word."""
    for vocab_batches, count_batches in read_groups(batches, "bucket"):
        word_index = pd.Index(unpack_column(vocab_batches, "words"))
        # An extra last row collects the counts of out-of-vocabulary words.
        counts = np.zeros((len(word_index) + 1) * n_contexts)
        for batch in count_batches:
            row_indices = word_index.get_indexer(unpack_column([batch], "words"))
            flat_indices = row_indices * n_contexts + unpack_column(
                [batch], "cells", np.int16
            )
            np.add.at(
                counts,
                flat_indices,
                unpack_column([batch], "counts", np.int32).astype(float),
            )
        classes = unpack_column(vocab_batches, "cells", np.int16)
        yield word_index.to_numpy(), classes, counts.reshape(-1, n_contexts)[:-1]


def _count_contexts(words: np.ndarray, cells: np.ndarray, n_buckets: int) -> Batches:
    order = cells.argsort(kind="stable")
    words, cells = words[order], cells[order]
    for start, stop in itertools.pairwise(find_run_boundaries(cells)):
        words[start:stop].sort()
    bounds = find_run_boundaries(words, cells)
    run_starts = bounds[:-1]
    counts = np.diff(bounds).astype(np.int32)
    return partition_by_hash(
        n_buckets, words=words[run_starts], cells=cells[run_starts], counts=counts
    )
