"""Jobs that run each operator with default settings on a full table in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, sha1, zeroifnull

from termjury.llm import stages
from termjury.llm.capture_index import CaptureIndex
from termjury.llm.class_model import score_texts, train_class_model
from termjury.llm.decontamination import find_contamination, flag_contaminated
from termjury.llm.extraction import extract_main_text, train_block_tree
from termjury.llm.html_examples import generate_example_pages
from termjury.llm.jaccard_join import compute_similarity_classes
from termjury.llm.licenses import scan_licenses
from termjury.llm.resampling import select_by_quality
from termjury.llm.stages import read_table
from termjury.llm.warc import read_records, write_archives
from termjury.sources.scratch import scratch_path


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and its length in code points."""
    tree = train_block_tree(generate_example_pages(spark))
    n_chars = length("text").cast("long").alias("n_chars")
    return extract_main_text(read_table(spark, data_dir, "pages"), tree).select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_kept"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count."""
    return compute_similarity_classes(read_table(spark, data_dir, "documents"))


def token_digests(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return stages.tokenize(spark, docs, data_dir, rank_file).drop("token_ids")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on a 90% split.

    A document is held out if the CRC-32 of its id is a multiple of ten, or if its id is null.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = zeroifnull(crc32(col("doc_id").cast("string"))) % 10 == 0
    model = train_class_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains benchmark items."""
    docs = read_table(spark, data_dir, "documents")
    matches = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return flag_contaminated(docs, matches)


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive and index all pages, then look up each URL and return its WARC record metadata."""
    output_dir = output_dir or scratch_path(spark, "crawl")
    pages = read_table(spark, data_dir, "pages")
    index = CaptureIndex.build(
        write_archives(pages, f"{output_dir}/warc"), f"{output_dir}/index"
    )
    return read_records(index.find(pages)).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether resampling selects it."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return select_by_quality(docs, labels).select(
        "doc_id", "keep", "log_weight", "draw"
    )
