"""Suffix arrays by induced sorting.

Only suffixes that start a rise after a fall (about a third) are sorted by comparison; the
order of all others follows from the order of the suffix one character further on.  They
pass through a queue that hands out positions by first character, in the order in which
they came, and that moves to disk what does not fit in memory.
"""

from __future__ import annotations

import tempfile

import numpy as np


class CharacterQueue:
    """Positions waiting under their first character; past `limit` positions, they wait on disk."""

    def __init__(self, limit: int = 16_000_000):
        self.waiting: list[list[np.ndarray | tuple[int, int]]] = [[] for _ in range(256)]
        self.limit, self.held, self.file = limit, 0, None

    def push(self, characters: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(characters, kind="stable")
        counts = np.bincount(characters, minlength=256)
        ends = np.cumsum(counts)
        for c in np.flatnonzero(counts):
            self.waiting[c].append(positions[order[ends[c] - counts[c]:ends[c]]])
        self.held += len(positions)
        if self.held > self.limit:
            self._to_disk()

    def _to_disk(self) -> None:
        self.file = self.file or tempfile.TemporaryFile()
        for parts in self.waiting:
            for i, part in enumerate(parts):
                if isinstance(part, np.ndarray):
                    parts[i] = (self.file.seek(0, 2), len(part))
                    self.file.write(part.astype(np.int64).tobytes())
        self.held = 0

    def pop(self, character: int) -> np.ndarray:
        """All positions that wait under a character, in the order of their arrival."""
        parts, self.waiting[character] = self.waiting[character], []
        out = [np.zeros(0, np.int64)]
        for part in parts:
            if isinstance(part, np.ndarray):
                self.held -= len(part)
                out.append(part)
            else:
                self.file.seek(part[0])
                out.append(np.frombuffer(self.file.read(8 * part[1]), np.int64))
        return np.concatenate(out)


def eight_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number; `text` must end in seven spare bytes."""
    return np.ndarray(len(text) - 7, "<u8", text.data, strides=(1,))


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of `text` (bytes) in the order of their suffixes, compared over `depth` bytes at least.

    Suffixes that agree that far are neighbours, in any order.
    """
    n = len(text)
    if n < 2:
        return np.arange(n)
    # A position rises if its suffix is smaller than the next one; equal characters do as what follows them.
    step = np.sign(np.diff(text.astype(np.int16)))
    changes = np.append(step != 0, True)
    following = np.minimum.accumulate(np.where(changes, np.arange(n), n)[::-1])[::-1]
    rises = np.append(step > 0, False)[following]
    starts = np.flatnonzero(rises[1:] & ~rises[:-1]) + 1
    padded = np.concatenate([text, np.zeros(depth + 16, np.uint8)])
    words = eight_bytes(padded)
    order = np.lexsort([words[starts + k].byteswap() for k in range(-(-depth // 8) * 8 - 8, -1, -8)])
    starts = starts[order]
    first = np.bincount(text[starts], minlength=256).cumsum()

    def before(positions: np.ndarray, rising: bool) -> np.ndarray:
        positions = positions[positions > 0] - 1
        return positions[rises[positions] == rising]

    falling: list[np.ndarray] = []
    queue = CharacterQueue()
    queue.push(text[-1:], np.array([n - 1]))
    for c in range(256):
        found = []
        while len(batch := queue.pop(c)):
            found.append(batch)
            batch = before(batch, False)
            queue.push(text[batch], batch)
        falling.append(np.concatenate(found) if found else np.zeros(0, np.int64))
        batch = before(starts[first[c - 1] if c else 0:first[c]], False)
        queue.push(text[batch], batch)
    out: list[np.ndarray] = []
    queue = CharacterQueue()
    for c in range(255, -1, -1):  # from the largest suffix down
        while len(batch := queue.pop(c)):
            out.append(batch)
            batch = before(batch, True)
            queue.push(text[batch], batch)
        batch = falling[c][::-1]
        out.append(batch)
        batch = before(batch, True)
        queue.push(text[batch], batch)
    return np.concatenate(out)[::-1]


def equal_runs(text: np.ndarray, positions: np.ndarray, length: int) -> np.ndarray:
    """Number the runs of neighbours in `positions` whose next `length` bytes (eight or more) are equal."""
    words = eight_bytes(np.concatenate([text, np.zeros(length + 8, np.uint8)]))
    new = np.zeros(len(positions), bool)
    for k in [*range(0, length - 7, 8), length - 8]:
        own = words[positions + k]
        new[1:] |= own[1:] != own[:-1]
    return np.cumsum(new)
