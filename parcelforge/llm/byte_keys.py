"""Sort keys as byte strings of one width, so that several columns compare as one value."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SIGN = np.uint64(1 << 63)


def number_bytes(values: np.ndarray) -> np.ndarray:
    """A row of eight bytes for each whole number; the rows' byte order is the numbers' order."""
    return (values.astype(np.int64).view(np.uint64) ^ SIGN).astype(">u8").view(np.uint8).reshape(-1, 8)


def bytes_number(rows: np.ndarray) -> np.ndarray:
    """The whole numbers of `number_bytes` rows."""
    return (np.ascontiguousarray(rows).view(">u8").ravel().astype(np.uint64) ^ SIGN).view(np.int64)


def joined(*columns: np.ndarray) -> np.ndarray:
    """The byte columns side by side, as one fixed-width string for each row."""
    rows = np.ascontiguousarray(np.hstack(columns))
    return rows.view(f"S{rows.shape[1]}").ravel()


def split(keys: np.ndarray) -> np.ndarray:
    """The bytes of fixed-width strings, a row for each."""
    return keys.view(np.uint8).reshape(len(keys), keys.dtype.itemsize)


def id_bytes(ids: pa.Array, largest_first: bool = False) -> np.ndarray:
    """Nine bytes for each whole-number id in ascending or descending order; null ids come last."""
    missing = np.asarray(ids.is_null().to_numpy(zero_copy_only=False), np.uint8)
    values = ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    return np.hstack([missing[:, None], number_bytes(~values if largest_first else values)])
