"""Select one condition per concept set and identify the sets pending review."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, min_by, struct

from termjury.functions.common import null_to_empty
from termjury.operators.concepts import (
    with_concept_text,
    deduplicate_candidates,
    filter_listings,
    require_columns,
)
from termjury.operators.skew import spread_join
from termjury.schemas import CONDITIONS, MEMBER_TYPES
from termjury.sources.tables import empty_frame

UNNAMED_CONDITION = "Unknown"

Conditions = DataFrame | Iterable[Mapping[str, object]]


def as_conditions(spark: SparkSession, conditions: Conditions) -> DataFrame:
    """Normalize a DataFrame or dictionaries of conditions; list position becomes ``ordinal``.

    ``name`` and ``clinical_prompt`` are optional in both forms.
    """
    if isinstance(conditions, DataFrame):
        require_columns(
            conditions, ("ordinal", "concept_set_id"), "The condition table"
        )
        missing = [name for name in CONDITIONS.names if name not in conditions.columns]
        return conditions.withColumns(
            {name: lit(None).cast("string") for name in missing}
        )
    records = [
        {**condition, "ordinal": index} for index, condition in enumerate(conditions)
    ]
    columns = {
        name: [record.get(name) for record in records] for name in CONDITIONS.names
    }
    return spark.createDataFrame(pa.table(columns), CONDITIONS)


def with_defaults(conditions: DataFrame) -> DataFrame:
    """Rename ``name`` to ``condition`` and fill null names and clinical prompts with defaults."""
    return conditions.select(
        "ordinal",
        "concept_set_id",
        coalesce("name", lit(UNNAMED_CONDITION)).alias("condition"),
        null_to_empty("clinical_prompt").alias("clinical_prompt"),
    )


def deduplicate_conditions(conditions: DataFrame) -> DataFrame:
    """Keep the first condition per non-null set id, with defaults; the rest are never reviewed."""
    first = min_by(struct("ordinal", "name", "clinical_prompt"), "ordinal")
    with_set_id = conditions.filter(col("concept_set_id").isNotNull())
    deduplicated = with_set_id.groupBy("concept_set_id").agg(first.alias("first"))
    return with_defaults(deduplicated.select("concept_set_id", "first.*"))


def stored_sets(ledger: DataFrame) -> DataFrame:
    """Return the ledger's distinct set ids, failures included; empty if the column is missing."""
    if "concept_set_id" not in ledger.columns:
        return empty_frame(ledger.sparkSession, "concept_set_id bigint")
    return (
        ledger.select("concept_set_id")
        .filter(col("concept_set_id").isNotNull())
        .distinct()
    )


def pending_sets(conditions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the deduplicated conditions for sets not yet in the ledger."""
    return _join_stored_sets(conditions, ledger, "left_anti")


def reviewed_sets(conditions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the deduplicated conditions for sets already in the ledger."""
    return _join_stored_sets(conditions, ledger, "left_semi")


def get_set_candidates(
    sets: DataFrame, concepts: DataFrame, types: Sequence[str] = MEMBER_TYPES
) -> DataFrame:
    """Return prepared concepts joined to ``sets``, the output of ``deduplicate_conditions``."""
    return with_concept_text(get_set_listings(sets, concepts, types))


def get_set_listings(
    sets: DataFrame, concepts: DataFrame, types: Sequence[str] = MEMBER_TYPES
) -> DataFrame:
    """Return distinct listings joined to ``sets``, the output of ``deduplicate_conditions``.

    Semi-joining on set ids first avoids shuffling the whole concept table for a few sets. The
    condition and clinical prompt are joined last and are not part of the deduplication.
    """
    join_keys = ["concept_set_id"]
    listings = spread_join(
        filter_listings(concepts, types), sets.select(join_keys), join_keys, "left_semi"
    )
    return spread_join(
        deduplicate_candidates(listings), sets.drop("ordinal"), join_keys
    )


def _join_stored_sets(conditions: DataFrame, ledger: DataFrame, how: str) -> DataFrame:
    sets = deduplicate_conditions(conditions)
    return sets.join(stored_sets(ledger), "concept_set_id", how).select(sets.columns)
