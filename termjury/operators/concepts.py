"""Transform a terminology export into candidates for models to grade."""

import warnings
from collections.abc import Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from termjury.functions.prompts import build_concept_text
from termjury.operators.skew import spread_join
from termjury.schemas import ALL_TYPES, CONCEPTS, MEMBER_TYPES, PAIR_KEYS

# Deduplication key for candidates. It excludes the listing type.
CANDIDATE_COLUMNS = (*PAIR_KEYS, "concept_name", "synonyms", "ancestors")

Concepts = DataFrame | pd.DataFrame


def require_columns(
    df: DataFrame,
    required: Sequence[str] = CONCEPTS.names,
    table_label: str = "The concept table",
) -> None:
    """Raise a ``ValueError`` listing any missing columns. Only the schema is inspected."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise ValueError(f"{table_label} lacks required columns: {', '.join(missing)}")


def as_concepts(concepts: Concepts) -> DataFrame:
    """Validate the columns of a Spark or pandas concept table and return a Spark DataFrame."""
    require_columns(concepts)
    if isinstance(concepts, DataFrame):
        return concepts
    table = pa.Table.from_pandas(concepts[CONCEPTS.names], preserve_index=False)
    # pandas infers floats for id columns with missing values and for columns with no values.
    casts = {
        field.name: col(field.name).cast(field.dataType)
        for field, arrow_type in zip(CONCEPTS, table.schema.types, strict=True)
        if pa.types.is_floating(arrow_type) or pa.types.is_null(arrow_type)
    }
    return SparkSession.active().createDataFrame(table).withColumns(casts)


def has_type(types: Sequence[str]) -> Column:
    """Return a predicate for listings whose type exactly matches one of ``types``."""
    if isinstance(types, str):
        raise TypeError("types must be a list of types, not a single string")
    return col("type").isin(list(types))


def filter_listings(
    concepts: DataFrame,
    types: Sequence[str] = ALL_TYPES,
    concept_set_id: int | None = None,
) -> DataFrame:
    """Filter listings by type and optionally by concept set, dropping rows with a null set id."""
    require_columns(concepts)
    set_id = col("concept_set_id")
    in_scope = (
        set_id.isNotNull() if concept_set_id is None else set_id == concept_set_id
    )
    return concepts.where(in_scope & has_type(types))


def deduplicate_candidates(listings: DataFrame) -> DataFrame:
    """Deduplicate listings to avoid paying for redundant model calls. Nulls compare equal."""
    return listings.select(*CANDIDATE_COLUMNS).distinct()


def with_concept_text(candidates: DataFrame) -> DataFrame:
    """Replace synonyms and ancestors with ``text``, the concept description used in prompts."""
    return candidates.withColumn("text", build_concept_text()).drop(
        "synonyms", "ancestors"
    )


def prepare_concepts(
    concepts: Concepts,
    types: Sequence[str] = ALL_TYPES,
    concept_set_id: int | None = None,
) -> DataFrame:
    """Validate, filter and deduplicate the concepts of one or all sets, and add ``text``."""
    return with_concept_text(
        deduplicate_candidates(
            filter_listings(as_concepts(concepts), types, concept_set_id)
        )
    )


def set_members(concepts: DataFrame) -> DataFrame:
    """Return the distinct (set, concept) membership pairs, excluding proposed concepts."""
    return (
        filter_listings(concepts, MEMBER_TYPES).select(*PAIR_KEYS).dropna().distinct()
    )


def preferred_names(concepts: DataFrame) -> DataFrame:
    """Return the lexicographically smallest non-empty name for each concept that has one."""
    named = concepts.where(col("concept_id").isNotNull() & (col("concept_name") != ""))
    return named.groupBy("concept_id").agg(F.min("concept_name").alias("concept_name"))


def attach_names(results: DataFrame, concepts: DataFrame) -> DataFrame:
    """Look up each result's name in ``concepts`` by concept id, preserving the row count.

    An existing name is kept if the source lists it for that id. The id and name columns come
    first, and ``stored_name`` and ``changed`` are appended.
    """
    other_cols = [
        name for name in results.columns if name not in ("concept_id", "concept_name")
    ]
    stored_name = (
        col("concept_name") if "concept_name" in results.columns else lit(None)
    )
    df = results.select(
        "concept_id", *other_cols, stored_name.cast("string").alias("stored_name")
    )
    name = col("stored_name")
    if "concept_name" in concepts.columns:
        source_names = concepts.select(
            "concept_id", col("concept_name").alias("stored_name")
        )
        source_names = source_names.dropna().distinct()
        fallback_names = source_names.groupBy("concept_id").agg(
            coalesce(F.min(when(name != "", name)), lit("")).alias("_best")
        )
        source_names = source_names.withColumn("_known", lit(True))
        df = spread_join(df, source_names, ["concept_id", "stored_name"], "left")
        df = spread_join(df, fallback_names, ["concept_id"], "left")
        name = when(col("_known"), name).otherwise(coalesce("_best", name))
    else:
        warnings.warn(
            "The source has no concept_name column; names stay as they are",
            stacklevel=2,
        )
    changed = ~name.eqNullSafe(col("stored_name"))
    return df.select(
        "concept_id",
        name.alias("concept_name"),
        *other_cols,
        "stored_name",
        changed.alias("changed"),
    )
