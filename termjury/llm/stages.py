"""Corpus preparation stages. Each takes the current documents and the corpus data directory."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, sha2, size

from termjury.llm import bpe
from termjury.llm.decontamination import find_contamination
from termjury.llm.id_filter import build_id_filter
from termjury.llm.jaccard_join import drop_near_duplicates
from termjury.llm.resampling import select_by_quality
from termjury.sources.scratch import materialize

RANK_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter documents by importance resampling, with the ``labels`` table defining the target.

    All columns are preserved. Rows sharing an id are kept or dropped together; null ids are kept.
    """
    selection_df = select_by_quality(docs, read_table(spark, data_dir, "labels"))
    rejected_df = (
        selection_df.groupBy("doc_id")
        .agg(F.max("keep").alias("keep"))
        .filter(~col("keep"))
    )
    return _exclude_docs(docs, rejected_df)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id per group and all columns."""
    return drop_near_duplicates(docs)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    All columns are preserved. Rows sharing an id are kept or dropped together; null ids are kept.
    """
    return _exclude_docs(
        docs, find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    )


def tokenize(
    spark: SparkSession, docs: DataFrame, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256``, ``token_ids`` per row.

    The digests cover the space-separated decimal token ids and the decoded bytes, respectively.
    ``rank_file`` defaults to ``RANK_FILE`` under ``$TOKENIZER_DIR``.
    """
    vocabulary = bpe.Vocabulary.load(
        rank_file or Path(os.environ["TOKENIZER_DIR"], RANK_FILE)
    )
    serialized_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return bpe.encode_and_decode(docs, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _exclude_docs(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti join on ``doc_id``, prefiltering so that rows that cannot match skip the shuffle."""
    ids_df = materialize(excluded_df.select("doc_id").distinct(), "unwanted")
    might_match = build_id_filter(ids_df)
    unmatched_df = docs.filter(might_match).join(
        ids_df, docs["doc_id"] == ids_df["doc_id"], "left_anti"
    )
    return docs.filter(~might_match).union(unmatched_df)
