"""Deduplication for streaming DataFrames."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key over the lifetime of the stream, however late a duplicate arrives.

    Streaming ``dropDuplicates`` shuffles every duplicate of a key to one task, with no partial
    aggregation. Rows are therefore deduplicated map-side first, so that a row delivered millions
    of times does not stall the micro-batch with a skewed task.
    """
    return deduplicate_within_batches(df, keys).dropDuplicates(list(keys))


def deduplicate_within_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key in each Arrow batch. Only the key columns leave the JVM."""

    @arrow_udf("boolean")
    def is_first(key_values: pa.Array) -> pa.Array:
        row_indices = np.arange(len(key_values))
        indexed_keys = pa.Table.from_struct_array(key_values).append_column(
            "_row", [row_indices]
        )
        first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("_row", "min")]
        )
        return pa.array(np.isin(row_indices, first_rows["_row_min"].to_numpy()))

    return df.filter(is_first.asNondeterministic()(struct(*keys)))
