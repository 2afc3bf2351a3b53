"""Extract the main text of web pages by classifying each text block with a decision tree."""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from termjury.functions.common import null_to_empty
from termjury.llm.batches import Batches, configure_arrow_batch_size, portions
from termjury.llm.decision_tree import Tree, grow_tree, predict
from termjury.llm.html_blocks import FEATURES, extract_block_features


def train_block_tree(
    labelled_pages: DataFrame,
    *,
    max_blocks: int = 100_000,
    max_depth: int = 8,
    min_leaf: int = 10,
) -> Tree:
    """Train the block classifier on pages with ``html`` and their expected main ``text``.

    A block is a positive example if it equals a line of ``text``. Nulls in either column are
    treated as empty strings. Training uses a deterministic sample of at most ``max_blocks``
    blocks. If there are no blocks, the resulting tree keeps everything.
    """

    def label_blocks(batches: Batches) -> Batches:
        for batch in portions(batches, "html"):
            examples = []
            for page in batch.to_pylist():
                main_lines = set(page["text"].split("\n"))
                examples += (
                    {
                        "text": text,
                        "features": list(map(float, features)),
                        "keep": text in main_lines,
                    }
                    for text, features in zip(
                        *extract_block_features(page["html"]), strict=True
                    )
                )
            if examples:
                yield pa.RecordBatch.from_pylist(examples)

    examples = (
        labelled_pages.select(
            null_to_empty("html").alias("html"), null_to_empty("text").alias("text")
        )
        .mapInArrow(label_blocks, "text string, features array<double>, keep boolean")
        .select("features", "keep", xxhash64("text", "features", "keep").alias("draw"))
        .orderBy("draw")
        .limit(max_blocks)
        .toArrow()
        .to_pydict()
    )
    features = np.array(examples["features"]).reshape(-1, len(FEATURES))
    return grow_tree(features, np.array(examples["keep"], bool), max_depth, min_leaf)


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """Return ``page_id``, ``url``, ``text``, ``n_blocks`` and ``n_kept`` per row of ``pages``.

    ``text`` contains the retained blocks in page order, one per line, with character references
    decoded and whitespace collapsed. It is empty when ``html`` is null or empty. Pages are never
    truncated, null ids and URLs pass through, duplicate rows are preserved and other columns are
    ignored. No shuffle is required.
    """

    def extract_partition(batches: Batches) -> Batches:
        for batch in portions(batches, "html"):
            parsed_pages = [
                extract_block_features(page) for page in batch["html"].to_pylist()
            ]
            features = np.array(
                [row for _, rows in parsed_pages for row in rows], float
            )
            predictions = iter(
                predict(tree, features.reshape(-1, len(FEATURES))).tolist()
            )
            main_blocks = [
                list(itertools.compress(texts, predictions))
                for texts, _ in parsed_pages
            ]
            yield pa.record_batch(
                {
                    "page_id": batch["page_id"],
                    "url": batch["url"],
                    "text": ["\n".join(texts) for texts in main_blocks],
                    "n_blocks": [len(texts) for texts, _ in parsed_pages],
                    "n_kept": [len(texts) for texts in main_blocks],
                }
            )

    return (
        configure_arrow_batch_size(pages)
        .select(
            col("page_id").cast("long"),
            col("url").cast("string"),
            null_to_empty("html").alias("html"),
        )
        .mapInArrow(
            extract_partition,
            "page_id long, url string, text string, n_blocks long, n_kept long",
        )
    )
