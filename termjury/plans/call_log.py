"""Log the model calls of a live review, keeping the log consistent with the results table."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    inline,
    lit,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
    timestamp_micros,
)

from termjury.operators.conditions import stored_sets
from termjury.operators.skew import spread_join
from termjury.schemas import CALL_LOG, LEDGER, TASK_KEYS
from termjury.sources.scratch import unique_name
from termjury.sources.tables import BatchId, Part, Table

# monotonically_increasing_id() stores the partition ID above this many bits of row number.
_ROW_BITS = 33
_PARTITION_BITS = 20


class CallLog:
    """Commits graded rows to ``results`` and their ``calls`` to ``log``.

    Two tables cannot be updated atomically, so rows first go to a write-ahead journal,
    ``<log>_journal``. If a run is interrupted between the two appends, ``settle`` replays the
    journal without losing or duplicating rows.
    """

    def __init__(self, log: Table, results: Table) -> None:
        self.log, self.results = log, results
        self.journal = replace(log, name=f"{log.name}_journal")
        self.next_id = _next_call_id(log.read(if_absent=CALL_LOG))

    def commit(self, graded: DataFrame) -> Part:
        """Commit graded rows and their ``calls``, and return the part appended to ``results``."""
        commit_id = unique_name("commit")
        staged = self.journal.replace(graded.withColumn("commit", lit(commit_id)))
        self._log_calls(staged, commit_id)
        return self.results.add(staged.drop("calls", "commit"))

    def settle(self) -> None:
        """Recover any commit left in the journal by an interrupted run."""
        if self.journal.exists() and (
            pending := self.journal.read().select("commit").first()
        ):
            staged = self.journal.read()
            self._log_calls(staged, pending.commit)
            stored = stored_sets(self.results.read(if_absent=LEDGER))
            uncommitted = spread_join(staged, stored, ["concept_set_id"], "left_anti")
            self.results.add(uncommitted.drop("calls", "commit"))
            self.close()

    def close(self) -> None:
        """Truncate the journal. Its rows must already be committed to both tables."""
        if self.journal.exists():
            self.journal.replace(self.journal.read().limit(0))

    def _log_calls(self, staged: DataFrame, commit_id: str) -> None:
        # Put the partition ID in the low bits so that each commit consumes a small ID range.
        row_index = monotonically_increasing_id() % 2**_ROW_BITS
        offset = shiftleft(row_index, _PARTITION_BITS) + spark_partition_id()
        calls = staged.select(*TASK_KEYS, inline("calls")).withColumns(
            {
                "call_id": offset + self.next_id,
                "started_at": timestamp_micros("started_micros"),
            }
        )
        logged = self.log.append(calls.select(CALL_LOG.names), BatchId(commit_id, 0))
        self.next_id = max(self.next_id, _next_call_id(logged))


def _next_call_id(calls: DataFrame) -> int:
    return calls.agg(coalesce(F.max("call_id") + 1, lit(0))).first()[0]
