"""Byte-level BPE in SQL: each task runs an embedded DuckDB over its own partition.

Text is pre-tokenized into words with a regex. Each distinct word is expanded to one row per byte,
and a recursive query merges its leftmost lowest-rank pair until no pair is in the merge table.
Decoding joins token ids to their bytes and concatenates them in order.
"""

import base64
import heapq
import itertools
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from termjury.llm.batches import Batches, portions, release_memory, select_texts
from termjury.llm.pretokenize import SPLIT_PATTERN, split_words
from termjury.llm.words import sizes_to_offsets, places

# The query processes all rows of a word once per merge, which is quadratic in word length.
# Longer words use a heap-based implementation that applies the same merges in the same order.
MAX_SQL_WORD_LENGTH = 256

# These limits bound per-task memory and do not affect results.
TEXT_PORTION_BYTES = 4 << 20
QUERY_ROWS = 1 << 19
REMEMBERED_WORDS = 1 << 20

# Each row holds a token spanning bytes start:stop of its word, plus the next token (follower).
# A merge keeps the right row of the pair, because it already has the correct next token.
BPE_MERGE_SQL = """
WITH RECURSIVE state(word, start, stop, token, follower, settled) AS (
    SELECT word, start, start + 1, token, follower, false FROM word_bytes
    UNION ALL
    SELECT word,
           CASE WHEN start = seam THEN pair_start ELSE start END,
           stop,
           CASE WHEN start = seam THEN merged ELSE token END,
           CASE WHEN stop = pair_start THEN merged ELSE follower END,
           merged IS NULL
    FROM state
    LEFT JOIN (
        SELECT word,
               min(rank::BIGINT << 32 | (start << 16) | stop) AS best,
               (best >> 32)::INTEGER AS merged,
               (best >> 16 & 65535)::INTEGER AS pair_start,
               (best & 65535)::INTEGER AS seam
        FROM state JOIN merges USING (token, follower)
        WHERE NOT settled
        GROUP BY word
    ) USING (word)
    WHERE NOT settled AND start IS DISTINCT FROM pair_start
)
SELECT word, token FROM state WHERE settled ORDER BY word, start
"""

# Bytes are represented as Latin-1 characters. Unknown ids decode to the UTF-8 bytes of U+FFFD.
DECODE_TOKENS_SQL = """
SELECT owner, string_agg(coalesce(spelling, '\xef\xbf\xbd'), '' ORDER BY place)
FROM placed_tokens LEFT JOIN spellings USING (token)
GROUP BY owner
"""

_TOKEN_IDS_TYPE = pa.list_(pa.int32())


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes, merge rules and the pre-tokenization pattern."""

    tokens: pa.Table
    merges: pa.Table
    pattern: str

    @classmethod
    def of(cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Build a vocabulary with ranks as ids and a merge for each pair that forms a token."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        columns = list(np.array(merges, np.int32).reshape(-1, 3).T)
        tokens = {
            "token": pa.array(ranks.values(), pa.int32()),
            "bytes": list(ranks),
            "spelling": [token.decode("latin-1") for token in ranks],
        }
        return cls(
            pa.table(tokens), pa.table(columns, ["token", "follower", "rank"]), pattern
        )

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls.of(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each full ``text`` without special tokens, returning ``doc_id`` and ``token_ids``.

    Null or empty text produces no ids. Returns one row per input row, including duplicates and
    null ids; other columns are ignored. Does not shuffle.
    """
    return _map_with_codec(
        select_texts(docs),
        vocabulary,
        "token_ids array<int>",
        lambda codec, texts: [codec.encode(texts)],
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids`` to bytes, returning ``doc_id`` and ``decoded``.

    A null list is treated as empty. Null or unknown ids decode to the replacement character.
    """
    ids = coalesce(col("token_ids").cast("array<int>"), array()).alias("token_ids")
    ids_df = encoded_df.select(col("doc_id").cast("long"), ids)
    return _map_with_codec(
        ids_df, vocabulary, "decoded binary", lambda codec, ids: [codec.decode(ids)]
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the output of ``encode`` plus the round-tripped ``decoded`` bytes, in one pass."""

    def round_trip(codec: _Codec, texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)]

    return _map_with_codec(
        select_texts(docs),
        vocabulary,
        "token_ids array<int>, decoded binary",
        round_trip,
    )


def _map_with_codec(
    rows: DataFrame, vocabulary: Vocabulary, columns: str, func: Callable
) -> DataFrame:
    input_col = rows.columns[1]
    names = ["doc_id", *(column.split()[0] for column in columns.split(","))]

    def process_partition(batches: Batches) -> Batches:
        with duckdb.connect(config={"threads": 1, "temp_directory": ""}) as database:
            codec = _Codec(database, vocabulary)
            for batch in portions(batches, input_col, TEXT_PORTION_BYTES):
                yield pa.record_batch(
                    [batch["doc_id"], *func(codec, batch[input_col])], names
                )
                pa.default_memory_pool().release_unused()
        del codec
        release_memory()

    return rows.mapInArrow(process_partition, f"doc_id long, {columns}")


class _Codec:
    """Per-task BPE encoder and decoder with a DuckDB connection and a cache of encoded words."""

    def __init__(
        self, database: duckdb.DuckDBPyConnection, vocabulary: Vocabulary
    ) -> None:
        self.database = database
        database.from_arrow(vocabulary.merges).create("merges")
        database.from_arrow(vocabulary.tokens.select(["token", "spelling"])).create(
            "spellings"
        )
        self.pattern = vocabulary.pattern
        self.tokens = vocabulary.tokens["token"].combine_chunks()
        self.token_bytes = vocabulary.tokens["bytes"].combine_chunks()
        self.ranks = dict(
            zip(self.token_bytes.to_pylist(), self.tokens.to_pylist(), strict=True)
        )
        self.byte_tokens = np.array(
            [self.ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._forget()

    def encode(self, texts: pa.Array) -> pa.Array:
        word_lists = split_words(texts, self.pattern)
        words = word_lists.values.dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(word_lists.offsets), ids.values
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        tokens = ids.flatten()
        row_ids = np.repeat(np.arange(len(ids), dtype=np.int32), ids.value_lengths())
        token_table = pa.table(
            {
                "owner": row_ids,
                "place": np.arange(len(tokens), dtype=np.int32),
                "token": tokens,
            }
        )
        parts = [[] for _ in range(len(ids))]
        for start in range(0, len(token_table), QUERY_ROWS):
            self.database.register(
                "placed_tokens", token_table.slice(start, QUERY_ROWS)
            )
            for row_id, decoded in self.database.execute(DECODE_TOKENS_SQL).fetchall():
                parts[row_id].append(decoded.encode("latin-1"))
        return pa.array([b"".join(part) for part in parts], pa.binary())

    def _forget(self) -> None:
        # Reset the cache to the vocabulary, so a word that is already a token is never split.
        self.words = self.token_bytes
        self.word_ids = pa.ListArray.from_arrays(
            np.arange(len(self.tokens) + 1), self.tokens
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if len(self.words) > REMEMBERED_WORDS:
            self._forget()
        cache_indices = pc.index_in(words, self.words).fill_null(-1).to_numpy().copy()
        lengths = pc.binary_length(words).to_numpy()
        short_misses = np.flatnonzero(
            (cache_indices < 0) & (lengths <= MAX_SQL_WORD_LENGTH)
        )
        long_misses = np.flatnonzero(
            (cache_indices < 0) & (lengths > MAX_SQL_WORD_LENGTH)
        )
        query_chunks = np.array_split(
            short_misses, lengths[short_misses].sum() // QUERY_ROWS + 1
        )
        ids = [
            self._contract(words.take(chunk)) for chunk in query_chunks if len(chunk)
        ]
        ids.append(
            pa.array(
                map(self._contract_long, words.take(long_misses).to_pylist()),
                _TOKEN_IDS_TYPE,
            )
        )
        misses = np.concatenate([short_misses, long_misses])
        cache_indices[misses] = len(self.words) + np.arange(len(misses))
        self.words = pa.concat_arrays([self.words, words.take(misses)])
        self.word_ids = pa.concat_arrays([self.word_ids, *ids])
        return self.word_ids.take(cache_indices)

    def _contract(self, words: pa.Array) -> pa.Array:
        lengths = pc.binary_length(words).to_numpy()
        tokens = self.byte_tokens[
            np.frombuffer(words.buffers()[2], np.uint8, lengths.sum())
        ]
        next_tokens = np.roll(tokens, -1)
        next_tokens[np.cumsum(lengths) - 1] = -1
        columns = {
            "word": np.repeat(np.arange(len(words), dtype=np.int32), lengths),
            "start": places(lengths).astype(np.int32),
            "token": tokens,
            "follower": next_tokens,
        }
        self.database.register("word_bytes", pa.table(columns))
        merged = self.database.execute(BPE_MERGE_SQL).fetchnumpy()
        sizes = np.bincount(merged["word"], minlength=len(words))
        return pa.ListArray.from_arrays(sizes_to_offsets(sizes), merged["token"])

    def _contract_long(self, word: bytes) -> list[int]:
        stops = dict(itertools.pairwise(range(len(word) + 1)))
        starts = {stop: start for start, stop in stops.items()}
        merge_heap = []

        def push_candidate(boundary: int) -> None:
            if 0 < boundary < len(word):
                start, stop = starts[boundary], stops[boundary]
                if (rank := self.ranks.get(word[start:stop])) is not None:
                    heapq.heappush(merge_heap, (rank, start, boundary, stop))

        for boundary in range(len(word)):
            push_candidate(boundary)
        while merge_heap:
            _, start, boundary, stop = heapq.heappop(merge_heap)
            if stops.get(start) == boundary and stops.get(boundary) == stop:
                del stops[boundary], starts[boundary]
                stops[start], starts[stop] = stop, start
                push_candidate(start)
                push_candidate(stop)
        return [self.ranks[word[start:stop]] for start, stop in stops.items()]
