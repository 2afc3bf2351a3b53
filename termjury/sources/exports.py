"""File exports for consumers outside Spark.

An export folder contains a single export, under ``current``, so reading the whole folder does not
duplicate rows. A new export is staged in ``<folder>.history`` and then swapped with the previous
one, which is archived there. A failed write leaves ``current`` unchanged, and no file is deleted.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from termjury import schemas
from termjury.sources import files
from termjury.sources.csv_files import read_csv, write_csv
from termjury.sources.scratch import unique_name

# Batch services limit upload size, so large exports are split across files.
REQUESTS_PER_FILE = 50_000


def current_export_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the current export in ``folder``."""
    if not files.exists(spark, f"{folder}/current"):
        raise FileNotFoundError(f"Nothing has been exported to {folder}")
    return f"{folder}/current"


def write_requests(requests: DataFrame, folder: str) -> None:
    """Export model requests as JSON Lines, partitioned by model."""
    writer = requests.write.partitionBy("llm_model").option(
        "maxRecordsPerFile", REQUESTS_PER_FILE
    )
    _replace_export(requests.sparkSession, folder, writer.json)


def read_requests(
    spark: SparkSession, folder: str, schema: StructType = schemas.BATCH_REQUESTS
) -> DataFrame:
    """Read the exported model requests."""
    reader = spark.read.schema(schema).option("lineSep", "\n")
    return reader.json(current_export_path(spark, folder)).select(schema.names)


def write_sheet(sheet: DataFrame, folder: str) -> None:
    """Export a sheet as UTF-8 CSV files that each have a header."""
    _replace_export(sheet.sparkSession, folder, lambda path: write_csv(sheet, path))


def read_sheet(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the exported sheet, failing on malformed records."""
    return read_csv(spark, current_export_path(spark, folder), schema, mode="FAILFAST")


def _replace_export(
    spark: SparkSession, folder: str, write: Callable[[str], None]
) -> None:
    folder = files.qualify_path(spark, folder)
    current_path = f"{folder}/current"
    history_path = f"{folder}.history/{unique_name('export')}"
    write(f"{history_path}/new")
    if files.exists(spark, current_path):
        files.publish(spark, current_path, f"{history_path}/replaced")
    files.publish(spark, f"{history_path}/new", current_path)
