"""Synthetic documents for testing the corpus operators."""

import random

import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "keep",
    "place",
    "draw",
    "digest",
    "size",
    "bucket",
    "word",
    "n",
    "score",
    "matches",
    "class_id",
    "token_ids",
    "unwanted",
    "_hash",
    "part",
    "common",
    "payload",
    "a.b",
)


def prose(rng: random.Random, length: int, prefix: str = "w") -> list[str]:
    """Generate random words with a Zipf-like frequency distribution."""
    return [f"{prefix}{int(5_000 ** rng.random())}" for _ in range(length)]


def replace_random_words(
    rng: random.Random, words: list[str], n_replacements: int
) -> list[str]:
    """Return a copy of ``words`` with new words at ``n_replacements`` random positions."""
    positions = set(rng.sample(range(len(words)), n_replacements))
    return [
        f"x{rng.getrandbits(30)}" if i in positions else word
        for i, word in enumerate(words)
    ]


def edge_case_documents() -> list[tuple]:
    """Return rows with nulls, blanks, unusual characters, a duplicate, and a huge word and text."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n "),
        (-4, "one"),
        (
            -5,
            "Ünï\x00code \U0001f600\U0001f600 İstanbul ǅ 漢字 “quoted” it's 1234 \x1c\x85 end  ",
        ),
        (-6, "the same row twice"),
        (-6, "the same row twice"),
        (None, "a row without an id"),
        (-7, "ab" * 30_000),
        (-8, " ".join(prose(random.Random(8), 150_000))),
    ]


def table(spark, rows, schema: pa.Schema = DOCUMENTS_SCHEMA, partitions: int = 3):
    """Create a DataFrame from ``rows``, adding ``CONFLICTING_COLUMNS`` to test name collisions."""
    rows = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for name in CONFLICTING_COLUMNS:
        rows = rows.append_column(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(rows).repartition(partitions)


def collect_by_id(df, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}
