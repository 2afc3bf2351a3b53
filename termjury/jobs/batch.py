"""Jobs for reviewing through a batch service that processes exported requests asynchronously."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from termjury.jobs.study import Storage, JobContext
from termjury.operators.batch import follow_up_requests
from termjury.plans.batch import import_replies
from termjury.schemas import FOLLOW_UP_REQUESTS
from termjury.sources.exports import read_requests, write_requests


def import_batch_replies(
    spark: SparkSession,
    data_dir: str,
    *,
    export: str | None = None,
    quarantine: str | None = None,
    **options: Unpack[Storage],
) -> DataFrame:
    """Load batch replies into the results table, for complete sets only; return the new rows.

    Requests are read from the ``export`` directory if given, otherwise from ``batch_requests``.
    """
    ctx = JobContext(spark, data_dir, **options)
    return import_replies(
        _load_requests(ctx, export),
        ctx.batch_replies,
        ctx.results_table(),
        ctx.table(quarantine, "stray_replies"),
    )


def resubmit_batch_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    export: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Export and return the requests that have no valid reply and have attempts remaining.

    Request IDs are preserved, so new replies count as retries of the same requests.
    """
    ctx = JobContext(spark, data_dir)
    if folder and folder == export:
        raise ValueError(
            "A follow-up batch must not replace the export that it continues"
        )
    folder = ctx.place(folder, "follow_up")
    retries = follow_up_requests(
        _load_requests(ctx, export), ctx.batch_replies, ctx.ledger
    )
    write_requests(retries.select(FOLLOW_UP_REQUESTS.names), folder)
    return read_requests(spark, folder, FOLLOW_UP_REQUESTS)


def _load_requests(ctx: JobContext, export: str | None) -> DataFrame:
    return read_requests(ctx.spark, export) if export else ctx.batch_requests
