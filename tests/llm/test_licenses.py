"""Tests for license scanning, using brute-force Dice scores and synthetic notices."""

import itertools
import random
from collections import Counter

import pytest

from termjury.llm.license_templates import default_templates
from termjury.llm.licenses import scan_licenses
from tests.llm.corpus import (
    collect_by_id,
    edge_case_documents,
    prose,
    replace_random_words,
    table,
)


def max_dice_score(words, template):
    template_bigrams = Counter(itertools.pairwise(template))
    spans = (words[a:b] for a, b in itertools.combinations(range(len(words) + 1), 2))
    span_bigrams = (Counter(itertools.pairwise(span)) for span in spans)
    return max(
        2
        * (counts & template_bigrams).total()
        / (counts.total() + template_bigrams.total())
        for counts in span_bigrams
    )


@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_size_bounds_cause_no_false_negatives(spark, threshold):
    rng = random.Random(6)
    template = rng.choices("abcd", k=11)
    texts = [rng.choices("abcde", k=rng.randint(1, 40)) for _ in range(300)]
    texts += [
        [*text[:5], *replace_random_words(rng, template, 1), *text[5:9]]
        for text in texts[:50]
    ]
    docs_df = table(spark, [(n, " ".join(words)) for n, words in enumerate(texts)])
    result_df = scan_licenses(docs_df, [("X", " ".join(template))], threshold=threshold)
    expected = {
        n
        for n, words in enumerate(texts)
        if max_dice_score(words, template) >= threshold
    }
    assert set(collect_by_id(result_df.filter("license IS NOT NULL"))) == expected
    assert 20 < len(expected) < 330


def test_uniquely_identifies_each_template_embedded_in_long_text(spark):
    filler = " ".join(prose(random.Random(7), 500))
    templates = default_templates()
    rows = [
        (n, f"{filler} {license_text} {filler}")
        for n, (_, license_text) in enumerate(templates)
    ]
    results_by_id = collect_by_id(scan_licenses(table(spark, rows)))
    for n, (name, _) in enumerate(templates):
        row = results_by_id[n]
        assert (row.licenses, row.dice, row.matches[0].first_word) == ([name], 1, 500)


def test_detects_notices_with_formatting_and_wording_variations(spark):
    mit_words = dict(default_templates())["MIT"].split()
    expected_by_text = {
        "/* LICENCED under the\n * Apache Licence, v. 2.0 */": ["Apache-2.0"],
        "This work is licensed under the GNU General Public License, version 3.": [
            "GPL-3.0"
        ],
        " ".join(replace_random_words(random.Random(1), mit_words, 5)): ["MIT"],
        "Released under the “MIT” License; licensed under CC BY–NC 4.0": [
            "CC-BY-NC-4.0",
            "MIT",
        ],
        "This photo is licensed under CC BY-NC-SA 2.0.": ["CC-BY-NC-SA-2.0"],
        "Released under the Mozilla Public Licence v. 1.1": ["MPL-1.1"],
        "The pub is licensed under the act, and all the rights of way are reserved.": [],
    }
    results_by_id = collect_by_id(
        scan_licenses(table(spark, enumerate(expected_by_text)))
    )
    assert [results_by_id[n].licenses for n in range(len(expected_by_text))] == list(
        expected_by_text.values()
    )


def test_edge_case_rows_empty_input_and_invalid_template(spark):
    result = scan_licenses(table(spark, edge_case_documents())).collect()
    assert [tuple(row)[1:] for row in result] == [(None, None, [], [])] * len(
        edge_case_documents()
    )
    assert scan_licenses(table(spark, [])).collect() == []
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(table(spark, []), [("X", "word")])
