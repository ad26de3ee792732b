"""Vectorised text helpers shared by the operators that run inside Arrow functions.

Texts are read straight from Arrow buffers as bytes. Work goes through them in
slices of bounded size, so memory does not depend on how many rows a batch
holds, and a text longer than a slice is worked on alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time.
SLICE_BYTES = 1 << 20

#: Bytes that end a word: space and the control characters from tab to carriage return.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Every byte, with A-Z turned into a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _letters() -> np.ndarray:
    """A random 64-bit value for each byte; both cases of a letter share one, spaces have 0."""
    values = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)[LOWER]
    values[SPACE] = 0
    return values


def _powers(base: int) -> np.ndarray:
    out = np.full(SLICE_BYTES, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_LETTERS = _letters()
_TABLES: dict[str, np.ndarray] = {}


def _tables() -> dict[str, np.ndarray]:
    if not _TABLES:
        base = int(_ODD)
        _TABLES.update(up=_powers(base), down=_powers(pow(base, -1, 1 << 64)))
    return _TABLES


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return x ^ (x >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text starts and ends in them; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, kind, len(column) + 1, column.offset * kind().itemsize).astype(np.int64)
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8, bounds[-1] - bounds[0], bounds[0]), bounds - bounds[0]


def slices(batches: Iterable[pa.RecordBatch], text: int, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of at most ``most`` bytes of text, or of one longer text."""
    for batch in batches:
        bounds = text_bytes(batch.column(text))[1]
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(bounds, bounds[first] + most, "right")) - 1
            last = min(max(last, first + 1), batch.num_rows, first + 60_000)
            yield batch.slice(first, last - first)
            first = last


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit value for each word, with A-Z lower-cased, and each text's first word.

    ``bounds`` are the texts' positions in ``data``. The second array has one
    more entry than there are texts, as ``bounds`` has.
    """
    inside = ~SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = bounds[:-1][bounds[:-1] < bounds[1:]]
    first[cuts] = inside[cuts]
    starts = np.flatnonzero(first)
    out, powers = np.empty(len(starts), np.uint64), _tables()
    at = 0
    while at < len(starts):  # as many whole words at a time as the table of powers covers
        to = int(np.searchsorted(starts, starts[at] + SLICE_BYTES, "left"))
        end = int(starts[to]) if to < len(starts) else len(data)
        if end - starts[at] > SLICE_BYTES and to - at > 1:
            to -= 1
            end = int(starts[to])
        low = int(starts[at])
        if end - low > SLICE_BYTES:
            out[at] = _long_word(data[low:end])
        else:
            values = _LETTERS[data[low:end]]
            values *= powers["up"][: end - low]
            own = starts[at:to] - low
            out[at:to] = np.add.reduceat(values, own) * powers["down"][own]
        at = to
    return mix(out), np.searchsorted(starts, bounds)


def _long_word(data: np.ndarray) -> np.uint64:
    """The value of a word that is longer than the table of powers, spaces after it included."""
    powers, total, step = _tables()["up"], np.zeros(1, np.uint64), np.ones(1, np.uint64)
    for i in range(0, len(data), SLICE_BYTES):
        part = _LETTERS[data[i : i + SLICE_BYTES]]
        total += np.sum(part * powers[: len(part)], dtype=np.uint64) * step
        step *= powers[-1:] * _ODD
    return total[0]
