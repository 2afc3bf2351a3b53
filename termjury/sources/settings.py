"""Read review settings from two small configuration tables: the model panel and the rubrics."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, desc

MAX_SETTINGS_ROWS = 1_000


class Model(NamedTuple):
    """A model's alias, as used in results, and its sampling temperature."""

    alias: str
    temperature: float = 0.0


def select_models(model_panel: DataFrame, selector: str | None = None) -> list[Model]:
    """Return the default panel or, given ``selector``, the matching models, default or not."""
    if selector is None:
        return _models(model_panel.filter("in_default"))
    models = _models(model_panel.filter(col("selector") == selector))
    if not models:
        raise ValueError(f"No model has the selector {selector!r}")
    return models


def extra_models(model_panel: DataFrame) -> list[Model]:
    """Return the available models that are not in the default panel."""
    return _models(model_panel.filter(~col("in_default")))


def rubric_versions(rubrics: DataFrame) -> dict[int, str]:
    """Return the text of each rubric keyed by version, latest first."""
    rows = _collect_settings(rubrics.select("rubric_version", "system_prompt"))
    return dict(sorted(rows, reverse=True))


def current_rubric(rubrics: DataFrame) -> str:
    """Return the text of the highest rubric version."""
    latest = rubrics.orderBy(desc("rubric_version")).first()
    if latest is None:
        raise ValueError("The rubrics table is empty")
    return latest.system_prompt


def _models(model_panel: DataFrame) -> list[Model]:
    rows = _collect_settings(model_panel.select("llm_model", "temperature"))
    return sorted(Model(alias, temperature or 0.0) for alias, temperature in rows)


def _collect_settings(table: DataFrame) -> list[Row]:
    rows = table.take(MAX_SETTINGS_ROWS + 1)
    if len(rows) > MAX_SETTINGS_ROWS:
        raise ValueError(f"A settings table may hold at most {MAX_SETTINGS_ROWS} rows")
    return rows
