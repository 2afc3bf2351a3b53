"""Turn raw documents into training tokens: filter, deduplicate, decontaminate, tokenize."""

from pyspark.sql import DataFrame, SparkSession

from termjury.llm import stages
from termjury.sources.scratch import materialize

STAGES = [
    ("quality", stages.filter_quality),
    ("near_duplicates", stages.remove_near_duplicates),
    ("decontamination", stages.remove_contaminated),
    ("tokenization", stages.tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stages in order on the documents in ``data_dir``, materializing each output."""
    docs = stages.read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
