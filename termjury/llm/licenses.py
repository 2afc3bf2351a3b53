"""Detect license text anywhere in a document using the Dice coefficient over word bigrams.

A span S matches a template T, both treated as bigram multisets, if 2|S & T| / (|S| + |T|) is at
least the threshold t. This requires S to share at least |T| t / (2 - t) bigrams and contain at most
|T| (2 - t) / t. The first bound prunes nearly every template for a given region of text, and the
second limits the spans to evaluate.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, get, sort_array

from termjury.llm.batches import Batches, portions, select_texts
from termjury.llm.license_templates import default_templates
from termjury.llm.words import (
    Hashes,
    sizes_to_offsets,
    places,
    tokenize_alphanumeric,
    shingles,
)

# Spelling variants mapped to their canonical form.
_SPELLING_VARIANTS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "v": "version",
    "https": "http",
    "noderivs": "noderivatives",
}

_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "dice": pa.float64(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
    }
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    *,
    threshold: float = 0.8,
) -> DataFrame:
    """Return each row's ``doc_id``, best ``license`` and ``dice``, ``licenses`` and ``matches``.

    ``templates`` are ``(license name, text)`` pairs. Matching ignores case, punctuation, line
    breaks and some spelling variants. Each match has ``license``, ``dice``, ``first_word``
    (zero-based) and ``n_words``. When matches overlap, the one with the highest margin (shared
    minus unshared bigrams) is kept, with ties broken by name.

    Texts are scanned in full, without a shuffle. If nothing matches, as for a null or empty text,
    ``license`` and ``dice`` are null and the arrays are empty. Duplicate rows and rows with a null
    id each produce an output row. Extra columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1.")
    scanner = _LicenseScanner(
        default_templates() if templates is None else templates, threshold
    )

    def scan_batches(batches: Batches) -> Batches:
        for batch in portions(batches):
            matches = pa.array(scanner.matches(batch["text"]), pa.list_(_MATCH_TYPE))
            yield pa.record_batch({"doc_id": batch["doc_id"], "matches": matches})

    match_schema = "struct<license:string,dice:double,first_word:long,n_words:long>"
    best_match = get("matches", 0)
    return (
        select_texts(docs)
        .mapInArrow(scan_batches, f"doc_id long, matches array<{match_schema}>")
        .select(
            "doc_id",
            best_match["license"].alias("license"),
            best_match["dice"].alias("dice"),
            sort_array(array_distinct("matches.license")).alias("licenses"),
            "matches",
        )
    )


class _LicenseScanner:
    """Matches texts using an inverted index from bigrams to the templates that contain them."""

    def __init__(self, templates: Sequence[tuple[str, str]], threshold: float) -> None:
        self.threshold = threshold
        spellings = pa.array(
            [
                f"{variant} {canonical}"
                for variant, canonical in _SPELLING_VARIANTS.items()
            ]
        )
        self.variants = tokenize_alphanumeric(spellings).values.reshape(-1, 2)
        self.names = [name for name, _ in templates]
        template_texts = pa.array([text for _, text in templates], pa.string())
        if not templates or tokenize_alphanumeric(template_texts).sizes.min() < 2:
            raise ValueError(
                "There must be a template, and each needs two words at least."
            )
        bigrams = self._bigrams(template_texts)
        vocabulary, bigram_ids = np.unique(bigrams.values, return_inverse=True)
        self.known = pd.Index(vocabulary)
        self.members = [
            Counter(ids.tolist()) for ids in np.split(bigram_ids, bigrams.bounds[1:-1])
        ]
        bigram_ids, self.postings = np.unique([bigram_ids, bigrams.owners], axis=1)
        self.posting_bounds = sizes_to_offsets(np.bincount(bigram_ids))
        self.sizes = bigrams.sizes
        self.fewest = np.ceil(self.sizes * threshold / (2 - threshold) - 1e-9)
        self.most = np.floor(self.sizes * (2 - threshold) / threshold + 1e-9).astype(
            int
        )

    def matches(self, texts: pa.Array) -> list[list[dict]]:
        bigrams = self._bigrams(texts)
        bigram_ids = self.known.get_indexer(bigrams.values)
        spans_by_text = [[] for _ in range(len(texts))]
        for text_idx, start, stop, template_id in self._candidates(bigrams, bigram_ids):
            for margin, dice, offset, length in self._spans(
                bigram_ids[start:stop].tolist(), template_id
            ):
                first_word = int(start - bigrams.bounds[text_idx]) + offset
                spans_by_text[text_idx].append(
                    (-margin, self.names[template_id], first_word, length, dice)
                )
        return [list(_drop_overlapping_spans(spans)) for spans in spans_by_text]

    def _bigrams(self, texts: pa.Array) -> Hashes:
        words = tokenize_alphanumeric(texts)
        for variant, canonical in self.variants:
            words.values[words.values == variant] = canonical
        return shingles(words, 2)

    def _candidates(self, bigrams: Hashes, bigram_ids: np.ndarray) -> Iterator[tuple]:
        """Return ``(text_idx, start, stop, template_id)`` for regions that pass the size bounds."""
        hits = np.flatnonzero(bigram_ids >= 0)
        posting_starts = self.posting_bounds[bigram_ids[hits]]
        counts = self.posting_bounds[bigram_ids[hits] + 1] - posting_starts
        template_ids = self.postings[np.repeat(posting_starts, counts) + places(counts)]
        order = np.argsort(template_ids, kind="stable")
        template_ids = template_ids[order]
        hits = np.repeat(hits, counts)[order]
        text_indices = np.searchsorted(bigrams.bounds, hits, "right") - 1
        # A matching span cannot contain a longer run of bigrams that are not in the template.
        gap_too_large = (
            np.diff(hits, prepend=0) - 1 > (self.most - self.sizes)[template_ids]
        )
        is_start = (
            gap_too_large
            | (np.diff(template_ids, prepend=-1) != 0)
            | (np.diff(text_indices, prepend=-1) != 0)
        )
        starts = np.flatnonzero(is_start)
        n_hits = np.diff(starts, append=len(hits))
        has_min_hits = n_hits >= self.fewest[template_ids[starts]]
        first = starts[has_min_hits]
        last = (starts + n_hits - 1)[has_min_hits]
        return zip(
            text_indices[first],
            hits[first],
            hits[last] + 1,
            template_ids[first],
            strict=True,
        )

    def _spans(
        self, bigram_ids: list[int], template_id: int
    ) -> Iterator[tuple[int, float, int, int]]:
        """Yield ``(margin, dice, start, length)`` for the best match, if any, at each start."""
        template_counts = self.members[template_id]
        size, min_shared, max_length = (
            int(x[template_id]) for x in (self.sizes, self.fewest, self.most)
        )
        if (Counter(bigram_ids) & template_counts).total() < min_shared:
            return
        hits = [
            start
            for start, bigram_id in enumerate(bigram_ids)
            if bigram_id in template_counts
        ]
        for start in hits[: len(hits) - min_shared + 1]:
            remaining = dict(template_counts)
            n_shared = 0
            best = (0.0, 0, 0)
            for length, bigram_id in enumerate(
                bigram_ids[start : start + max_length], 1
            ):
                if remaining.get(bigram_id):
                    remaining[bigram_id] -= 1
                    n_shared += 1
                    best = max(best, (2 * n_shared / (length + size), n_shared, length))
                elif length - n_shared > max_length - size:
                    break
            dice, n_shared, length = best
            if dice >= self.threshold:
                yield 3 * n_shared - length - size, dice, start, length


def _drop_overlapping_spans(spans: list[tuple]) -> Iterator[dict]:
    covered = set()
    for _, name, first_word, length, dice in sorted(spans):
        if covered.isdisjoint(positions := range(first_word, first_word + length)):
            covered.update(positions)
            yield {
                "license": name,
                "dice": dice,
                "first_word": first_word,
                "n_words": length + 1,
            }
