"""Bloom filter on document ids, used to drop most non-matching rows before a join's shuffle."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, pmod, xxhash64

from termjury.llm.batches import Batches, sum_arrays

CELLS_PER_ID = 32
MAX_CELLS = 1 << 26


def build_id_filter(ids: DataFrame) -> Column:
    """Return a Bloom filter predicate that is true for every ``doc_id`` in ``ids``.

    The false positive rate is about 1 / ``CELLS_PER_ID``, so an exact join must follow. The filter
    is capped at 8 MB, so the rate increases beyond two million ids. ``ids`` is evaluated twice.
    """
    num_bits = min(CELLS_PER_ID * (ids.count() + 1), MAX_CELLS)
    bit_index = pmod(xxhash64(col("doc_id").cast("long")), num_bits)

    def build_bitmap(batches: Batches) -> np.ndarray:
        bitmap = np.zeros(num_bits, bool)
        for batch in batches:
            bitmap[batch[0].to_numpy()] = True
        return bitmap

    bits = np.packbits(
        sum_arrays(ids.select(bit_index), build_bitmap, (num_bits,), bool),
        bitorder="little",
    )

    @arrow_udf("boolean")
    def is_bit_set(bit_indices: pa.Array) -> pa.Array:
        byte, bit = np.divmod(bit_indices.to_numpy(), 8)
        return pa.array(bits[byte] >> bit & 1 == 1)

    return is_bit_set(bit_index)
