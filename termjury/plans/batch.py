"""Batch review: import responses from a batch service instead of calling models directly."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from termjury.operators.batch import request_states, find_unmatched_replies
from termjury.operators.skew import spread_join
from termjury.schemas import LEDGER, OUTCOME_COLUMNS
from termjury.sources.scratch import materialize
from termjury.sources.tables import Table


def import_replies(
    requests: DataFrame, replies: DataFrame, table: Table, quarantine: Table
) -> DataFrame:
    """Append sets not yet stored whose requests have all finished, and return the new rows.

    Sets with pending requests are deferred to a later run. Responses that are malformed or match
    no request are appended to ``quarantine`` unless already present.
    """
    unmatched = find_unmatched_replies(requests, replies)
    quarantined_ids = quarantine.read(if_absent=unmatched.schema).select("reply_id")
    quarantine.append(unmatched.join(quarantined_ids, "reply_id", "left_anti"))

    states = request_states(requests, replies, table.read(if_absent=LEDGER))
    states = materialize(states, "request_states")
    pending_set_ids = (
        states.filter(~col("finished")).select("concept_set_id").distinct()
    )
    completed = spread_join(states, pending_set_ids, ["concept_set_id"], "left_anti")
    results = requests.join(
        completed.select("request_id", *OUTCOME_COLUMNS), "request_id"
    )
    return table.append(
        results.withColumnRenamed("prompt", "raw_llm_input").select(LEDGER.names)
    )
