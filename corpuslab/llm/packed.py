"""Many small entries in few rows, for shuffles of values by the hundred for each document.

A row holds the arrays of one part's entries, so that Spark moves and stores
eight bytes for a value instead of a row, and a task works on whole arrays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: For each name in ``names``: its size, how many of ``values`` are its own, and a number for each of those.
PACKED = "part int, names binary, sizes binary, counts binary, values binary, times binary"
_SCHEMA = pa.schema([("part", pa.int32()), *((c, pa.binary()) for c in ("names", "sizes", "counts", "values", "times"))])


def dealt(parts: int, part: np.ndarray, names: np.ndarray, sizes: np.ndarray, values: np.ndarray, times: np.ndarray | None = None) -> pa.RecordBatch:
    """Entries (name, size, value and number; those of a name side by side) packed into one row for each part."""
    order = np.argsort(part.astype(np.uint16) if parts < 1 << 16 else part, kind="stable")
    part, names, sizes, values = part[order], names[order], sizes[order], values[order]
    cuts = np.flatnonzero(np.diff(part, prepend=-1))
    rows = []
    for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(part)]):
        new = np.flatnonzero(np.append(True, (names[a + 1 : b] != names[a : b - 1]) | (sizes[a + 1 : b] != sizes[a : b - 1])))
        own = times[order[a:b]].tobytes() if times is not None else b""
        rows.append((int(part[a]), names[a:b][new].tobytes(), sizes[a:b][new].tobytes(), np.diff(np.append(new, b - a)).astype(np.uint32).tobytes(), values[a:b].tobytes(), own))
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _SCHEMA)], schema=_SCHEMA) if rows else pa.RecordBatch.from_pylist([], _SCHEMA)


def gathered(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """All entries of each part of a partition: name, size, value and number."""
    parts: dict[int, list] = {}
    for batch in batches:
        for part, *row in zip(*(c.to_pylist() for c in batch.columns)):
            parts.setdefault(part, []).append(row)
    while parts:
        rows = parts.popitem()[1]
        names, sizes, counts, values, times = (np.frombuffer(b"".join(c), t) for c, t in zip(zip(*rows), (np.int64, np.uint32, np.uint32, np.uint64, np.uint32)))
        yield np.repeat(names, counts), np.repeat(sizes, counts), values, times
