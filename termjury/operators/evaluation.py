"""Evaluate every candidate with every model in a panel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    explode,
    inline,
    lit,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from termjury.functions.prompts import build_full_prompt
from termjury.operators.concepts import CANDIDATE_COLUMNS, with_concept_text
from termjury.operators.panels import Panel
from termjury.schemas import BATCH_REQUESTS, EVALUATION_COLUMNS
from termjury.sources.settings import Model


def fan_out(df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Create one task per row and model, exploding a literal array of aliases to avoid a join."""
    return df.withColumn("llm_model", explode(lit(list(models)).cast("array<string>")))


def evaluate(candidates: DataFrame, panel: Panel, rubric: str) -> DataFrame:
    """Return one audit record per prepared candidate and model, including failed tasks.

    Missing ``concept_name``, ``text`` and ``clinical_prompt`` columns default to empty strings.
    The last two go into the prompt; other columns pass through before the evaluation columns.
    """
    if not panel.models:
        raise ValueError("The panel has no models")
    prompt_cols = ("clinical_prompt", "text")
    missing = [
        name
        for name in ("concept_name", *prompt_cols)
        if name not in candidates.columns
    ]
    tasks = fan_out(
        candidates.withColumns({name: lit("") for name in missing}), panel.models
    )
    results = panel.answer(tasks, build_full_prompt(rubric))
    passthrough_cols = [
        name
        for name in results.columns
        if name not in (*EVALUATION_COLUMNS, *prompt_cols)
    ]
    return results.select(*passthrough_cols, *EVALUATION_COLUMNS)


def build_requests(
    listings: DataFrame, models: Sequence[Model], rubric: str
) -> DataFrame:
    """Build the batch API requests needed to evaluate the output of ``get_set_listings``.

    ``request_id`` is a 63-bit hash of the listing and the full payload. An unchanged request
    keeps its id across exports, and a stale response cannot be matched to a changed prompt.
    """
    settings = array(
        *(struct(lit(alias), lit(temperature)) for alias, temperature in models)
    )
    typed_settings = settings.cast(
        "array<struct<llm_model: string, temperature: double>>"
    )
    request_hash = xxhash64("listing", "llm_model", "temperature", "prompt")
    return (
        with_concept_text(
            listings.withColumn("listing", to_json(struct(*CANDIDATE_COLUMNS)))
        )
        .select("*", inline(typed_settings), build_full_prompt(rubric).alias("prompt"))
        .withColumn("request_id", shiftrightunsigned(request_hash, 1))
        .select(BATCH_REQUESTS.names)
    )
