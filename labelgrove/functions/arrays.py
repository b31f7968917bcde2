"""Conversions between Spark array columns in Arrow format and NumPy matrices."""

import numpy as np
import pyarrow as pa


def list_array_to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix. Null elements become -1."""
    list_array = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    flat = list_array.flatten().fill_null(-1).to_numpy()
    return flat.reshape(len(list_array), len(flat) // len(list_array))


def to_list_array(values: np.ndarray) -> pa.ListArray:
    """Convert a NumPy array to an Arrow list array with one flattened list per index of the first axis."""
    offsets = np.arange(0, values.size + 1, values[0].size, dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, values.ravel())
