"""Benchmark passages in documents, found with the q-gram lemma.

Items are cut into overlapping stretches of ``WINDOW`` bytes. A copy of one
with at most ``budget`` edits shares a known number of its q-grams, all near one diagonal (place in the
document less place in the stretch). So shared q-grams are counted in bands of
diagonals that overlap by half, and only bands that reach that number are
aligned, character by character within the band.

Letters' case and the kind of white space are ignored. The benchmark is a
query set: it is worked on in blocks of bounded size, each sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslab.llm.text import LOWER, SPACE, slices, text_bytes

#: Bytes in a q-gram, and in the stretches of an item that are looked for.
Q, WINDOW = 10, 80

#: Shared q-grams that a stretch must keep after its edits.
LEAST = 8

#: Bytes of benchmark text sent to the tasks at once.
BLOCK_BYTES = 4 << 20

_FOLD = LOWER.copy()
_FOLD[SPACE] = 32


def _grams(text: np.ndarray) -> np.ndarray:
    """A 64-bit value for the q-gram that starts at each byte of a folded text."""
    n = len(text) - Q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    eight = np.empty(n + Q - 8, np.uint64)
    for i in range(min(8, len(eight))):
        own = eight[i::8]
        own[:] = np.frombuffer(text[i : i + 8 * len(own)].tobytes(), np.uint64)
    return (eight[:n] ^ (eight[Q - 8 :] << np.uint64(7)) * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)


def budget(length: int) -> int:
    """The edits allowed in a stretch of ``length`` bytes."""
    return max(0, (length - Q + 1 - LEAST) // Q)


def _stretches(length: int) -> list[tuple[int, int]]:
    """Where the stretches of an item begin and end: one each half ``WINDOW``, and the last."""
    last = max(length - WINDOW, 0)
    return [(a, min(a + WINDOW, length)) for a in sorted({*range(0, last + 1, WINDOW // 2), last})]


class Probes:
    """The stretches of a block of items and their q-grams."""

    def __init__(self, items: list[tuple[object, str]]):
        folded = [(i, _FOLD[np.frombuffer(t.encode(), np.uint8)]) for i, t in items if t and len(t.encode()) >= Q + LEAST]
        own = [(i, t[a:b]) for i, t in folded for a, b in _stretches(len(t))]
        self.items, self.sizes = [i for i, _ in own], np.array([len(t) for _, t in own], np.int64)
        self.texts = np.zeros((len(own), WINDOW), np.uint8)
        for row, (_, t) in zip(self.texts, own):
            row[: len(t)] = t
        grams = [_grams(t) for _, t in own] or [np.zeros(0, np.uint64)]
        probe, place = np.repeat(np.arange(len(grams)), [len(g) for g in grams]), np.concatenate([np.arange(len(g)) for g in grams])
        values = np.concatenate(grams)
        order = np.argsort(values, kind="stable")
        self.probe, self.place = probe[order], place[order]
        self.values, first = np.unique(values[order], return_index=True)
        self.first = np.append(first, len(order))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.values >> np.uint64(44)] = True
        self.budget = np.array([budget(n) for n in self.sizes.tolist()], np.int64)

    def find(self, data: np.ndarray, bounds: np.ndarray) -> list[tuple[int, object, int, int, int]]:
        """(text, item, start, end, edits) of the closest stretch for each text and item, in bytes of the text."""
        text = _FOLD[data]
        values = _grams(text)
        if not len(self.values) or not len(values):
            return []
        at = np.flatnonzero(self.maybe[values >> np.uint64(44)])
        slot = np.minimum(np.searchsorted(self.values, values[at]), len(self.values) - 1)
        same = self.values[slot] == values[at]
        at, slot = at[same], slot[same]
        doc = np.searchsorted(bounds, at, "right") - 1
        whole = at + Q <= bounds[doc + 1]
        at, slot = at[whole], slot[whole]
        times = self.first[slot + 1] - self.first[slot]
        hit = np.repeat(self.first[slot] - np.cumsum(times) + times, times) + np.arange(times.sum())
        # Band b holds the diagonals from b * step to (b + 2) * step; WINDOW keeps diagonals positive.
        step = budget(WINDOW) + 1
        band = (np.repeat(at, times) - self.place[hit] + WINDOW) // step
        keys, count = np.unique(np.concatenate([self.probe[hit] << 32 | band, self.probe[hit] << 32 | band - (band > 0)]), return_counts=True)
        keys = keys[count >= LEAST]
        probe, low = keys >> 32, (keys & 0xFFFFFFFF) * step - WINDOW
        edits, end = self._align(text, probe, low, 2 * step)
        good = edits <= self.budget[probe]
        best: dict = {}
        for p, e, stop in zip(probe[good].tolist(), edits[good].tolist(), end[good].tolist()):
            d = int(np.searchsorted(bounds, stop - 1, "right")) - 1
            start = max(int(bounds[d]), stop - int(self.sizes[p]))
            best[d, self.items[p]] = min(best.get((d, self.items[p]), (99,)), (e, start - int(bounds[d]), stop - int(bounds[d])))
        return [(d, item, start, end, e) for (d, item), (e, start, end) in best.items()]

    def _align(self, text: np.ndarray, probe: np.ndarray, low: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Edits between each stretch and the closest place in its band, and where that place ends."""
        offsets, sizes = np.arange(width + 1), self.sizes[probe]
        cost = np.zeros((len(probe), width + 1), np.int64)
        padded = np.concatenate([np.zeros(WINDOW, np.uint8), text, np.zeros(2 * WINDOW + width, np.uint8)])
        for k in range(WINDOW):
            new = cost + (padded[(low + k + WINDOW)[:, None] + offsets] != self.texts[probe, k][:, None])
            new[:, :-1] = np.minimum(new[:, :-1], cost[:, 1:] + 1)
            new = np.minimum.accumulate(new - offsets, 1) + offsets
            cost = np.where((k < sizes)[:, None], new, cost)
        best = cost.argmin(1)
        return cost.min(1), np.minimum(low + sizes + best, len(text))


def _blocks(benchmark: DataFrame, key: str, text: str) -> Iterator[Probes]:
    """The benchmark's items, a bounded number of bytes at a time."""
    block, size = [], 0
    for row in benchmark.select(key, text).filter(F.col(text).isNotNull()).toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1])
        if size >= BLOCK_BYTES:
            yield Probes(block)
            block, size = [], 0
    yield Probes(block)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, *, key: str = "doc_id", item: str = "item_id", text: str = "text") -> DataFrame:
    """Documents that hold a stretch of a benchmark item: ``start`` and ``end`` (code points) of the closest one, and its ``edits``.

    One row for each document and item. Items of fewer than 18 bytes are not
    looked for. Null and empty texts and items match nothing; a repeated row is
    reported each time, and a null key is kept.
    """
    kinds = docs.schema[key].dataType.simpleString(), benchmark.schema[item].dataType.simpleString()
    columns = f"key {kinds[0]}, item {kinds[1]}, start long, end long, edits int"
    texts, out = docs.select(F.col(key).alias("key"), F.col(text).alias("text")), None

    def searching(probes: Probes):
        def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, 1):
                data, bounds = text_bytes(part.column(1))
                keys, rows = part.column(0), []
                for d, found, start, end, edits in probes.find(data, bounds):
                    raw = data[bounds[d] : bounds[d] + end]
                    letters = np.cumsum((raw & 0xC0) != 0x80)
                    rows.append({"key": keys[d].as_py(), "item": found, "start": int(letters[start - 1]) if start else 0, "end": int(letters[-1]), "edits": edits})
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

        return search

    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(docs.sparkSession.createDataFrame([], columns).schema)
    for probes in _blocks(benchmark, item, text):
        found = texts.mapInArrow(searching(probes), columns)
        out = found if out is None else out.unionByName(found)
    return out.withColumnsRenamed({"key": key, "item": item})


def without_benchmark(docs: DataFrame, benchmark: DataFrame, *, item: str = "item_id", text: str = "text") -> DataFrame:
    """The documents without any benchmark passage, with all their columns."""
    place = docs.columns.index(text)

    def keeping(probes: Probes):
        def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, place):
                clean = np.ones(part.num_rows, bool)
                clean[[d for d, *_ in probes.find(*text_bytes(part.column(place)))]] = False
                yield part.filter(pa.array(clean))

        return keep

    for probes in _blocks(benchmark, item, text):
        docs = docs.mapInArrow(keeping(probes), docs.schema)
    return docs
