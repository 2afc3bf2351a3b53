"""Convert grader output into rows of the results table."""

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, raise_error, struct

from termjury.operators.skew import spread_join
from termjury.schemas import TAG_COLUMNS
from termjury.sources.scratch import materialize

# A grader maps the candidates of pending sets to result rows with any schema. It receives
# condition, concept_set_id, concept_id, concept_name, text, clinical_prompt and TICKET, and returns
# a DataFrame or the columns to select. If it does more than select, filter and join, its output
# must keep TICKET or concept_set_id so each result can be attributed to its condition and set.
Grader = Callable[[DataFrame], DataFrame | Sequence[Column | str]]
TICKET = "ticket"


def grade_and_tag(candidates: DataFrame, grader: Grader) -> DataFrame:
    """Run the grader and tag rows with the input condition and set, overriding any it returns."""
    candidates = materialize(
        candidates.withColumn(TICKET, struct(*TAG_COLUMNS)), "candidates"
    )
    graded = grader(candidates)
    if not isinstance(graded, DataFrame):
        graded = candidates.select(TICKET, *graded)
    elif TICKET not in graded.columns:
        graded = _with_candidate_lineage(graded, candidates)
    grader_cols = [
        name for name in graded.columns if name not in (TICKET, *TAG_COLUMNS)
    ]
    return graded.select(f"{TICKET}.*", *grader_cols)


def union_results(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Union two DataFrames by column name, filling missing columns with null."""
    return existing_df.unionByName(new_df, allowMissingColumns=True)


def _with_candidate_lineage(graded: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join rows to their candidates on the file name and row index in hidden ``_metadata``."""
    metadata = candidates.metadataColumn("_metadata")
    row_id = struct(metadata["file_name"], metadata["row_index"]).alias("_place")
    try:
        with_row_id = graded.select("*", row_id)
    except AnalysisException:
        if "concept_set_id" not in graded.columns:
            raise ValueError(
                f"This grader's rows must keep {TICKET} or concept_set_id"
            ) from None
        set_tags = candidates.select("concept_set_id", TICKET).distinct()
        unknown_set_error = raise_error(
            "The grader returned a concept_set_id that it was not given"
        )
        joined = spread_join(graded, set_tags, ["concept_set_id"], "left")
        return joined.withColumn(TICKET, coalesce(TICKET, unknown_set_error))
    return spread_join(with_row_id, candidates.select(row_id, TICKET), ["_place"]).drop(
        "_place"
    )
