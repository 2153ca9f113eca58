"""Arrays as compact binary values, for messages between tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack(numbers: np.ndarray) -> bytes:
    """Compress an array with its bytes sorted by significance, as most high ones are 0."""
    planes = np.ascontiguousarray(numbers.reshape(-1)).view(np.uint8).reshape(-1, numbers.itemsize).T
    return np.int64(planes.size).tobytes() + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: pa.Scalar, kind: type) -> np.ndarray:
    """Restore an array that :func:`pack` has made."""
    packed = data.as_py()
    size = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], size, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).reshape(-1)
