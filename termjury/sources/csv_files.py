"""Lossless RFC 4180 CSV I/O: an unquoted empty field is null and "" is an empty string."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    rtrim,
    substr,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from termjury.sources.scratch import unique_name

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^,]*+),'


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one CSV file per partition."""
    df.write.mode(mode).options(**_CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession, paths: str | list[str], schema: StructType, **options: str
) -> DataFrame:
    """Read CSV files whose column order matches ``schema``."""
    # Spark reads every field equal to nullValue as null, even a quoted one. A unique sentinel
    # ensures that only unquoted empty fields are null.
    read_options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "nullValue": unique_name("null"),
        **options,
    }
    return spark.read.schema(schema).options(**read_options).csv(paths)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records and headers as ``source_file``, an increasing ``line`` and ``raw_record``."""
    # With a single-field schema, Spark puts multi-field records in the corrupt record column unparsed.
    schema = StructType.fromDDL("only_field string, unfit string")
    records = read_csv(
        spark, folder, schema, header="false", columnNameOfCorruptRecord="unfit"
    )
    # Escape plus signs in the file URI so url_decode does not turn them into spaces.
    uri = replace(col("_metadata.file_path"), lit("+"), lit("%2B"))
    return records.select(
        url_decode(uri).alias("source_file"),
        monotonically_increasing_id().alias("line"),
        rtrim(coalesce("unfit", "only_field"), lit("\r\n")).alias("raw_record"),
    ).filter(col("raw_record") != "")


def split_fields(record: Column) -> Column:
    """Split a CSV record with any number of fields into an array of values."""

    def unquote(field: Column) -> Column:
        inner = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
        return when(field.like('"%"'), inner).when(field != "", field)

    return transform(
        regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN), 1), unquote
    )
