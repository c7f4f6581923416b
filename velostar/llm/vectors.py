"""Arrow columns of number lists as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def matrix(column: pa.Array | pa.ChunkedArray, fill: float = 0, width: int | None = None) -> np.ndarray:
    """One row for each list; short lists are filled up to ``width``, or to the longest one."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    width = max(lengths, default=0) if width is None else width
    filled = np.full((len(column), width), fill, values.dtype)
    filled[np.arange(width) < lengths[:, None]] = values
    return filled
