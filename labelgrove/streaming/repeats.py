"""Deduplication of redelivered rows in a stream."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from labelgrove.functions.sql import column


def deduplicate_stream(stream_df: DataFrame, *keys: str) -> DataFrame:
    """Keep the first row for each key, however late its duplicates arrive.

    Unlike an aggregation, streaming deduplication shuffles every row to the task that owns its key. Duplicates are
    therefore dropped map-side first, so that a repeatedly resent row cannot overload a single task. Only the key
    columns are sent to Python for this step.
    """

    @arrow_udf("boolean")
    def is_first_occurrence(*key_arrays: pa.Array) -> pa.Array:
        key_names = [f"key_{index}" for index in range(len(key_arrays))]
        row_indices = np.arange(len(key_arrays[0]))
        key_table = pa.table([*key_arrays, row_indices], [*key_names, "place"])
        first_occurrences = key_table.group_by(key_names, use_threads=False).aggregate(
            [("place", "min")]
        )
        return pa.array(np.isin(row_indices, first_occurrences["place_min"]))

    return stream_df.filter(
        is_first_occurrence.asNondeterministic()(*map(column, keys))
    ).dropDuplicates(list(keys))
