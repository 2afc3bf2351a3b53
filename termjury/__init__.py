"""Score the concepts in clinical concept sets with a panel of language models, on Spark."""

from termjury.operators.concepts import prepare_concepts
from termjury.operators.evaluation import evaluate
from termjury.operators.panels import LivePanel, Panel, RecordedPanel, ThriftyPanel
from termjury.operators.results import TICKET
from termjury.plans.review import (
    Review,
    review_concept_set,
    review_condition,
    review_conditions,
)
from termjury.rubric import DEFAULT_RUBRIC
from termjury.schemas import ALL_TYPES, MEMBER_TYPES
from termjury.session import build_session
from termjury.sources.hosted import ChatService
from termjury.sources.settings import Model, select_models
from termjury.sources.tables import Table

__all__ = [
    "ALL_TYPES",
    "DEFAULT_RUBRIC",
    "MEMBER_TYPES",
    "TICKET",
    "ChatService",
    "LivePanel",
    "Model",
    "Panel",
    "RecordedPanel",
    "Review",
    "Table",
    "ThriftyPanel",
    "build_session",
    "evaluate",
    "prepare_concepts",
    "review_concept_set",
    "review_condition",
    "review_conditions",
    "select_models",
]
