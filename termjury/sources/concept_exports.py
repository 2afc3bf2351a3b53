"""Load the CSV exports of a terminology tool into a typed concept table."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    col,
    length,
    lit,
    ltrim,
    min_by,
    size,
    try_element_at,
    when,
)
from pyspark.sql.types import StringType

from termjury.operators.skew import spread_join
from termjury.schemas import CONCEPTS
from termjury.sources.csv_files import read_records, split_fields
from termjury.sources.scratch import materialize
from termjury.sources.tables import Table, as_table


def load_concept_exports(
    spark: SparkSession, folder: str, table: Table | str, quarantine: Table | str
) -> DataFrame:
    """Overwrite ``table`` with the valid records in ``folder`` and return the stored table.

    The files are read once, and each record is then joined to its own file's header. Files may
    therefore differ in column order and have extra columns, but a missing required column fails
    the load before either table is written. Malformed records overwrite the ``quarantine`` table,
    with columns ``source_file`` and ``raw_record``.
    """
    records = materialize(read_records(spark, folder), "records")
    headers = materialize(_parse_headers(records), "headers")
    _check(headers, folder)
    data_rows = (
        spread_join(records, headers, ["source_file"])
        .filter(col("line") != col("header_line"))
        .withColumn("fields", split_fields(col("raw_record")))
    )
    raw_cols = [
        try_element_at("fields", col("places")[i]) for i in range(len(CONCEPTS))
    ]
    typed_cols = [
        raw.try_cast(field.dataType).alias(field.name)
        for raw, field in zip(raw_cols, CONCEPTS)
    ]
    cast_failures = [
        (length(raw) > 0) & typed.isNull()
        for raw, typed, field in zip(raw_cols, typed_cols, CONCEPTS)
        if field.dataType != StringType()
    ]
    is_malformed = reduce(operator.or_, cast_failures, size("fields") != col("width"))
    corrupt_record = when(is_malformed, col("raw_record")).alias("raw_record")
    parsed = materialize(
        data_rows.select(*typed_cols, "source_file", corrupt_record), "parsed_records"
    )
    is_rejected = col("raw_record").isNotNull()
    as_table(spark, quarantine).replace(
        parsed.filter(is_rejected).select("source_file", "raw_record")
    )
    return as_table(spark, table).replace(
        parsed.filter(~is_rejected).select(CONCEPTS.names)
    )


def _parse_headers(records: DataFrame) -> DataFrame:
    """Return each file's header line, column count and required column positions (0 if missing)."""
    names = split_fields(
        ltrim(min_by("raw_record", "line"), lit("\N{BYTE ORDER MARK}"))
    )
    positions = [array_position(names, name).cast("int") for name in CONCEPTS.names]
    return records.groupBy("source_file").agg(
        F.min("line").alias("header_line"),
        size(names).alias("width"),
        array(*positions).alias("places"),
    )


def _check(headers: DataFrame, folder: str) -> None:
    is_complete = ~array_contains("places", 0)
    header = headers.orderBy(is_complete, "source_file").first()
    if header is None:
        raise ValueError(f"{folder} holds no CSV file with a header")
    if missing := [
        name for name, position in zip(CONCEPTS.names, header.places) if not position
    ]:
        raise ValueError(
            f"{header.source_file} lacks required columns: {', '.join(missing)}"
        )
