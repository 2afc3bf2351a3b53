"""Exchange clustering (Kneser and Ney, 1993) for class-based bigram models.

Up to a constant, the corpus log likelihood is the sum of n log n over class pair counts, minus
twice the same sum over class counts. Each step removes a word from its class and reassigns it to
the class that maximizes this objective.
"""

import numpy as np

MAX_SWEEPS = 20

# Small enough that the intermediate arrays for one batch fit in the CPU cache.
_WORD_BATCH_SIZE = 512


def move_word(
    pair_counts: np.ndarray,
    class_id: int,
    left: np.ndarray,
    right: np.ndarray,
    self_loops: float,
    num_candidates: int,
) -> int:
    """Move a word to the best of the first ``num_candidates`` classes and return that class.

    ``pair_counts`` holds the class pair counts with the word assigned to ``class_id``, and is
    updated in place. ``left`` and ``right`` count the word's left and right neighbours by class,
    excluding the word itself. ``self_loops`` counts how often the word follows itself.
    """
    _add_word(pair_counts, class_id, -left, -right, -self_loops)
    incoming = pair_counts[:, :num_candidates].T
    outgoing = pair_counts[:num_candidates]
    diag = outgoing.diagonal()
    diag_left = left[:num_candidates]
    diag_right = right[:num_candidates]
    gains = (
        _nlogn_delta(incoming, left).sum(axis=1)
        + _nlogn_delta(outgoing, right).sum(axis=1)
        + _nlogn_delta(diag, diag_left + diag_right + self_loops)
        - _nlogn_delta(diag, diag_left)
        - _nlogn_delta(diag, diag_right)
        - 2 * _nlogn_delta(outgoing.sum(axis=1) + diag_left, right.sum() + self_loops)
    )
    best_class = int(gains.argmax())
    _add_word(pair_counts, best_class, left, right, self_loops)
    return best_class


def find_best_classes(
    pair_counts: np.ndarray,
    classes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    self_loops: np.ndarray,
    num_candidates: int,
) -> np.ndarray:
    """Return the class ``move_word`` would pick for each word (row), holding all others fixed."""
    pair_counts = pair_counts.astype(float)
    best = np.empty(len(classes), np.int64)
    for start in range(0, len(classes), _WORD_BATCH_SIZE):
        batch = slice(start, start + _WORD_BATCH_SIZE)
        gains = _compute_gains(
            pair_counts, classes[batch], left[batch], right[batch], self_loops[batch]
        )[:, :num_candidates]
        best[batch] = gains.argmax(axis=1)
        # Break ties with move_word so that floating-point summation order doesn't pick the class.
        is_near_max = np.isclose(gains, gains.max(axis=1, keepdims=True), rtol=1e-10)
        for i in start + np.flatnonzero(is_near_max.sum(axis=1) > 1):
            best[i] = move_word(
                pair_counts.copy(),
                classes[i],
                left[i],
                right[i],
                self_loops[i],
                num_candidates,
            )
    return best


def run_exchange_clustering(
    bigrams: np.ndarray, classes: np.ndarray, num_candidates: int
) -> np.ndarray:
    """Reassign words one at a time until convergence, for at most ``MAX_SWEEPS`` sweeps.

    Words whose class id is ``num_candidates`` or higher are never reassigned.
    """
    classes = classes.copy()
    bigrams = bigrams.astype(float)
    num_classes = max(num_candidates, classes.max() + 1)
    pair_counts = count_class_pairs(bigrams, classes, num_classes)
    self_loops = bigrams.diagonal().copy()
    np.fill_diagonal(bigrams, 0)
    for _ in range(MAX_SWEEPS):
        previous_classes = classes.copy()
        for word in np.flatnonzero(classes < num_candidates):
            left = np.bincount(classes, bigrams[:, word], num_classes)
            right = np.bincount(classes, bigrams[word], num_classes)
            classes[word] = move_word(
                pair_counts,
                classes[word],
                left,
                right,
                self_loops[word],
                num_candidates,
            )
        if np.array_equal(classes, previous_classes):
            break
    return classes


def count_class_pairs(
    bigrams: np.ndarray, classes: np.ndarray, num_classes: int
) -> np.ndarray:
    """Aggregate word bigram counts into class pair counts."""
    membership = np.eye(num_classes)[classes]
    return membership.T @ bigrams @ membership


def _compute_gains(
    pair_counts: np.ndarray,
    classes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Compute the log likelihood gain of assigning each word to each class.

    Removing a word only affects the row and column of its current class.
    """
    is_current = classes[:, None] == np.arange(len(pair_counts))
    word_counts = (right.sum(axis=1) + self_loops)[:, None]
    incoming = pair_counts.T[classes] - left
    outgoing = pair_counts[classes] - right
    incoming[is_current] = outgoing[is_current] = (
        incoming[is_current] - right[is_current] - self_loops
    )
    gains = (
        _sum_nlogn_deltas(pair_counts, np.where(is_current, 0, left))
        + _sum_nlogn_deltas(pair_counts.T, np.where(is_current, 0, right))
        + _nlogn_delta(outgoing, left[is_current][:, None])
        + _nlogn_delta(incoming, right[is_current][:, None])
    )
    gains[is_current] = (
        _nlogn_delta(incoming, left) + _nlogn_delta(outgoing, right)
    ).sum(axis=1)
    diag = np.where(is_current, incoming, pair_counts.diagonal())
    return (
        gains
        + _nlogn_delta(diag, left + right + self_loops[:, None])
        - _nlogn_delta(diag, left)
        - _nlogn_delta(diag, right)
        - 2
        * _nlogn_delta(pair_counts.sum(axis=1) - is_current * word_counts, word_counts)
    )


def _sum_nlogn_deltas(pair_counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    """Sum the n log n deltas from adding each ``increments`` row to each ``pair_counts`` column.

    ``increments`` is mostly zeros, so only its nonzero entries are evaluated.
    """
    words, classes = np.nonzero(increments)
    row_starts = np.flatnonzero(np.diff(words, prepend=-1))
    deltas = _nlogn_delta(pair_counts[classes], increments[words, classes, None])
    sums = np.zeros(increments.shape)
    sums[words[row_starts]] = np.add.reduceat(deltas, row_starts)
    return sums


def _add_word(
    pair_counts: np.ndarray,
    class_id: int,
    left: np.ndarray,
    right: np.ndarray,
    self_loops: float,
) -> None:
    pair_counts[:, class_id] += left
    pair_counts[class_id] += right
    pair_counts[class_id, class_id] += self_loops


def _nlogn_delta(counts: np.ndarray, increments: np.ndarray | float) -> np.ndarray:
    """Return the change in n log n when ``increments`` is added to ``counts``."""
    new_counts = counts + increments
    return new_counts * np.log(np.maximum(new_counts, 1)) - counts * np.log(
        np.maximum(counts, 1)
    )
