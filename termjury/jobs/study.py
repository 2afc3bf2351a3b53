"""Shared job context: input datasets, model panels and output locations."""

from collections.abc import Mapping, Sequence
from dataclasses import fields
from functools import cached_property
from typing import TypedDict, Unpack

from pyspark.sql import DataFrame, SparkSession

from termjury.operators.calling import Clients
from termjury.operators.conditions import get_set_candidates, pending_sets
from termjury.operators.panels import LivePanel, Panel, RecordedPanel
from termjury.schemas import MAX_ATTEMPTS
from termjury.sources.dataset import Dataset
from termjury.sources.hosted import ChatService, Transport
from termjury.sources.rehearsal import stub_client_factories
from termjury.sources.scratch import scratch_path, unique_name
from termjury.sources.settings import Model, current_rubric, select_models
from termjury.sources.tables import PARQUET, Table

RECORDED, REHEARSED = "recorded", "rehearsed"

_SERVICE_OPTIONS = {field.name for field in fields(ChatService)}
_HOSTED_THROTTLE_DEFAULTS = {"max_concurrent_calls": 32, "backoff_seconds": 1.0}


class Storage(TypedDict, total=False):
    """Options for jobs that write results: the table name and the format for new tables."""

    table: str
    table_format: str


class AnswerOptions(TypedDict, total=False):
    """Options for jobs that need model responses.

    Responses come from the caller's ``clients``, the ``ChatService`` at ``endpoint``, or the
    ``answers`` mode: "recorded" replays the call log and "rehearsed" uses stub clients.
    """

    answers: str
    clients: Clients
    endpoint: str
    api_key: str
    key_variable: str
    api_version: str
    deployments: Mapping[str, str]
    transport: Transport
    temperature: float
    max_concurrent_calls: int
    backoff_seconds: float


class GradingOptions(Storage, AnswerOptions):
    """Options for jobs that request model responses and store them."""


class JobContext(Dataset):
    """A dataset combined with job options. Unnamed outputs are written to scratch space."""

    def __init__(
        self, spark: SparkSession, location: str, **options: Unpack[GradingOptions]
    ) -> None:
        super().__init__(spark, location)
        if unknown := options.keys() - GradingOptions.__optional_keys__:
            raise TypeError(f"Unknown options: {', '.join(sorted(unknown))}")
        self.options = {
            name: value for name, value in options.items() if value is not None
        }
        self._sources = self.options.keys() & {"answers", "clients", "endpoint"}
        if len(self._sources) > 1:
            raise ValueError("Give only one of answers, clients and endpoint")

    @cached_property
    def rubric(self) -> str:
        """The current rubric."""
        return current_rubric(self.rubrics)

    @cached_property
    def aliases(self) -> list[str]:
        """The model aliases in the default panel."""
        return [model.alias for model in select_models(self.model_panel)]

    def panel(
        self,
        models: Sequence[Model] | None = None,
        default: str = RECORDED,
        max_attempts: int = MAX_ATTEMPTS,
    ) -> Panel:
        """Build a panel using the configured response source, falling back to ``default``.

        If ``models`` is omitted, use the models of the caller's clients, or else the default panel.
        """
        options = self.options
        if models is None:
            models = [*map(Model, options.get("clients", ()))] or select_models(
                self.model_panel
            )
        aliases = [model.alias for model in models]
        throttle = {
            name: options[name] for name in _HOSTED_THROTTLE_DEFAULTS if name in options
        }
        if "clients" in options:
            clients = {
                name: client
                for name, client in options["clients"].items()
                if name in aliases
            }
        elif "endpoint" in options:
            service = ChatService(
                **{key: options[key] for key in _SERVICE_OPTIONS & {*options}}
            )
            configured_models = (
                Model(alias, options.get("temperature", temp)) for alias, temp in models
            )
            clients = service.clients(configured_models)
            throttle = _HOSTED_THROTTLE_DEFAULTS | throttle
        elif options.get("answers", default) == REHEARSED:
            clients = stub_client_factories(aliases, max_attempts)
        elif options.get("answers", default) == RECORDED:
            return RecordedPanel(self.calls, aliases)
        else:
            raise ValueError(f"answers must be {RECORDED} or {REHEARSED}")
        return LivePanel(clients, max_attempts=max_attempts, **throttle)

    def upkeep_panel(
        self, models: Sequence[Model] | None = None, default: str = RECORDED
    ) -> Panel:
        """Build a panel for maintenance jobs. Named tables require an explicit response source."""
        if "table" in self.options and not self._sources:
            raise ValueError(
                "To change a named table, give one of answers, clients and endpoint"
            )
        return self.panel(models, default)

    def pending_candidates(self) -> DataFrame:
        """Return the candidates to grade when resuming a review from the dataset's ledger."""
        return get_set_candidates(
            pending_sets(self.conditions, self.ledger), self.concepts
        )

    def table(self, name: str | None, prefix: str) -> Table:
        """Return the named catalog table, or a new scratch table if no name is given."""
        storage_format = self.options.get("table_format", PARQUET)
        if name:
            return Table(self.spark, name, format=storage_format)
        return Table(
            self.spark, unique_name(prefix), self.place(None, prefix), storage_format
        )

    def named_table(self) -> Table:
        """Return the table specified by the ``table`` option, which may not exist yet."""
        return self.table(self.options.get("table"), "results")

    def results_table(self) -> Table:
        """Return ``named_table``, initializing it from the dataset's ledger if it does not exist."""
        table = self.named_table()
        if table.exists():
            return table
        if table.format == PARQUET and not self.database and self.has("review_ledger"):
            table.start_from(self.path("review_ledger"), self.ledger.schema)
        else:
            table.replace(self.ledger)
        return table

    def place(self, path: str | None, prefix: str) -> str:
        """Return ``path``, or a new scratch path if none is given."""
        return path or scratch_path(self.spark, prefix)
