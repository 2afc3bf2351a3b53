"""Readers for a study's input tables, stored in one folder or one database."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from termjury import schemas
from termjury.sources import files
from termjury.sources.tables import Table, empty_frame

DATABASE_PREFIX = "catalog:"


class Dataset:
    """Reads ``<location>/<table>.parquet``, or the tables of ``catalog:<database>``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = str(location).rstrip("/")
        in_catalog = self.location.startswith(DATABASE_PREFIX)
        self.database = (
            self.location.removeprefix(DATABASE_PREFIX) if in_catalog else None
        )

    def path(self, table: str) -> str:
        """Return the path to a table's Parquet file or folder in a file-based dataset."""
        return f"{self.location}/{table}.parquet"

    def has(self, table: str) -> bool:
        """Return whether the table exists. Raise if the study's folder or database is missing."""
        if self.database:
            self.spark.catalog.getDatabase(self.database)
            return self.spark.catalog.tableExists(f"{self.database}.{table}")
        if not files.exists(self.spark, self.location):
            raise FileNotFoundError(f"There is no study at {self.location}")
        return files.exists(self.spark, self.path(table))

    @cached_property
    def concepts(self) -> DataFrame:
        """One row per listing of a concept in a set.

        The schema is inferred from the files because an explicit one would hide missing columns.
        """
        return self._read("concepts")

    @cached_property
    def conditions(self) -> DataFrame:
        """The ordered list of conditions to review."""
        return self._read("conditions", schemas.CONDITIONS)

    @cached_property
    def model_panel(self) -> DataFrame:
        """The available models."""
        return self._read("model_panel", schemas.MODEL_PANEL)

    @cached_property
    def rubrics(self) -> DataFrame:
        """All versions of the grading rubric."""
        return self._read("rubrics", schemas.RUBRICS)

    @cached_property
    def ledger(self) -> DataFrame:
        """Evaluations stored by previous runs, including any columns added by graders.

        Empty if the study has not been reviewed yet.
        """
        if not self.has("review_ledger"):
            return empty_frame(self.spark, schemas.LEDGER)
        ledger = self._read("review_ledger")
        if missing := [
            name for name in schemas.LEDGER.names if name not in ledger.columns
        ]:
            raise ValueError(
                f"review_ledger lacks required columns: {', '.join(missing)}"
            )
        return ledger

    @cached_property
    def calls(self) -> DataFrame:
        """The model service log, one row per call."""
        return self._read("model_calls", schemas.MODEL_CALLS)

    @cached_property
    def links(self) -> DataFrame:
        """The vocabulary's is-a links."""
        return self._read("concept_links", schemas.CONCEPT_LINKS)

    @cached_property
    def decisions(self) -> DataFrame:
        """Human expert decisions for a subset of pairs."""
        return self._read("expert_decisions", schemas.EXPERT_DECISIONS)

    @cached_property
    def batch_requests(self) -> DataFrame:
        """The prompts that were sent to a batch service."""
        return self._read("batch_requests", schemas.BATCH_REQUESTS)

    @cached_property
    def batch_replies(self) -> DataFrame:
        """The batch service's responses. A retried request has multiple rows."""
        return self._read("batch_replies", schemas.BATCH_REPLIES)

    def _read(self, table: str, schema: StructType | None = None) -> DataFrame:
        if self.database:
            return Table(self.spark, f"{self.database}.{table}").read()
        return self.spark.read.load(self.path(table), "parquet", schema)
