"""NumPy helpers shared by the operators' executor-side code."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    lengths = lengths.astype(np.int64)
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any key changes value."""
    mask = np.zeros(len(keys[0]), bool)
    mask[:1] = True
    for key in keys:
        mask[1:] |= key[1:] != key[:-1]
    return mask


def rows_to_byte_strings(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to byte strings, which Arrow hashes and sorts much faster than NumPy."""
    binary_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(matrix).reshape(-1))
    return pa.Array.from_buffers(binary_type, len(matrix), [None, data])


def factorize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows in order of first appearance, and each row's index into them."""
    encoded = rows_to_byte_strings(matrix).dictionary_encode()
    num_distinct = len(encoded.dictionary)
    width = matrix.shape[1]
    values = np.frombuffer(
        encoded.dictionary.buffers()[1], matrix.dtype, num_distinct * width
    )
    return values.reshape(num_distinct, width), encoded.indices.to_numpy()
