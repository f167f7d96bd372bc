"""Reading PNG and BMP pictures, and the small grid of gray values they are compared by."""

from __future__ import annotations

import struct
import zlib
from functools import lru_cache

import numpy as np

GRID = 8

_PNG = bytes.fromhex("89504E470D0A1A0A")
_GRAY = np.array([0.299, 0.587, 0.114])


def _unfiltered(rows: np.ndarray, step: int) -> np.ndarray:
    """Undo the PNG row filters; each row starts with its filter's number, `step` is bytes a pixel."""
    out = np.zeros((len(rows) + 1, rows.shape[1] - 1), np.uint8)
    for y, row in enumerate(rows):
        kind, line, up = row[0], row[1:], out[y]
        if kind == 1:
            line = np.cumsum(line.reshape(-1, step), axis=0, dtype=np.uint8).ravel()
        elif kind == 2:
            line = line + up
        elif kind in (3, 4):
            done, above = [0] * step + line.tolist(), [0] * step + up.tolist()
            for x in range(step, len(done)):
                a, b, c = done[x - step], above[x], above[x - step]
                if kind == 3:
                    guess = (a + b) // 2
                else:
                    guess = min((abs(b - c), 0, a), (abs(a - c), 1, b), (abs(a + b - 2 * c), 2, c))[2]
                done[x] = (done[x] + guess) % 256
            line = np.array(done[step:], np.uint8)
        elif kind:
            raise ValueError("unknown row filter")
        out[y + 1] = line
    return out[1:]


def _read_png(data: bytes) -> np.ndarray:
    width, height, depth, colors, _, _, interlaced = struct.unpack_from(">IIBBBBB", data, 16)
    if depth != 8 or colors not in (0, 2) or interlaced:
        raise ValueError("only plain 8-bit gray and RGB pictures can be read")
    packed, at = [], 8
    while at + 8 <= len(data):
        size, kind = struct.unpack_from(">I4s", data, at)
        if kind == b"IDAT":
            packed.append(data[at + 8:at + 8 + size])
        at += size + 12
    step = 3 if colors == 2 else 1
    pixels = np.frombuffer(zlib.decompress(b"".join(packed)), np.uint8).reshape(height, 1 + width * step)
    return _unfiltered(pixels, step).reshape(height, width, step)


def _read_bmp(data: bytes) -> np.ndarray:
    start, _, width, height, _, bits, packing = struct.unpack_from("<IIiiHHI", data, 10)
    if bits != 24 or packing:
        raise ValueError("only plain 24-bit pictures can be read")
    line = -(-width * 3 // 4) * 4
    rows = np.frombuffer(data, np.uint8, line * abs(height), start).reshape(abs(height), line)
    pixels = rows[:, :width * 3].reshape(abs(height), width, 3)[:, :, ::-1]
    return pixels[::-1] if height > 0 else pixels


def read_picture(data: bytes | None) -> np.ndarray | None:
    """Pixels as height x width x 1 (gray) or 3 (RGB); None if the file is absent, broken or of another kind."""
    try:
        if data and data.startswith(_PNG):
            return _read_png(data)
        if data and data.startswith(b"BM"):
            return _read_bmp(data)
    except (ValueError, zlib.error, struct.error):
        pass
    return None


@lru_cache(maxsize=1024)
def _shares(n: int) -> np.ndarray:
    """How much each of n pixels counts in each of the grid's equal parts."""
    edges = np.arange(GRID + 1)[:, None] * n / GRID
    inside = np.clip(edges, np.arange(n), np.arange(1, n + 1))
    return (inside[1:] - inside[:-1]) * GRID / n


def gray_cells(pixels: np.ndarray) -> np.ndarray:
    """Mean gray, 0 to 255, of 8 x 8 equal cells; a pixel across a border counts by its share of area."""
    gray = pixels[:, :, 0].astype(float) if pixels.shape[2] == 1 else pixels @ _GRAY
    return (_shares(len(gray)) @ gray @ _shares(gray.shape[1]).T).ravel()
