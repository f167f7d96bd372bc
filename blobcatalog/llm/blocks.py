"""Arrays of numbers packed into single binary values, to send many small rows through a shuffle as one."""

from __future__ import annotations

import struct
from functools import lru_cache

import numpy as np
import zstandard

#: Making a compressor takes longer than to compress a small array with it.
_compressor = lru_cache(lambda level: zstandard.ZstdCompressor(level=level))


def pack(*arrays: np.ndarray, level: int = 1) -> bytes:
    """The arrays, each compressed on its own."""
    out = []
    for array in arrays:
        body = _compressor(level).compress(np.ascontiguousarray(array).tobytes())
        out.append(struct.pack("<3sI", array.dtype.str.encode()[-3:], len(body)) + body)
    return b"".join(out)


def unpack(data: bytes) -> list[np.ndarray]:
    """The arrays given to `pack`."""
    out, at = [], 0
    while at < len(data):
        kind, size = struct.unpack_from("<3sI", data, at)
        at += struct.calcsize("<3sI")
        out.append(np.frombuffer(zstandard.decompress(data[at:at + size]), kind.decode()))
        at += size
    return out
