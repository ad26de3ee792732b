"""Stretches of text that repeat themselves, such as looped boilerplate or a stuck generator.

A run is a stretch of words with one period: words that far apart are equal.
It counts from ``WORDS`` words and ``PERIODS`` periods on, and reaches as far
as the period holds.

Every word of a run occurs in it at least ``PERIODS`` times. So a word that is
rarer than that in a segment of text is in no run there, and splits the
segment; in the smaller segments more words are too rare. Little more than the
runs is left when nothing splits any longer.

What is left is scanned for lags. Sequences of 1, 2, 4, 8 ... words are looked
up at the place where they come next. In a run, sequences of between one and
two periods return after exactly one period, from the run's start to its last
two periods, and never sooner. So each run is one stretch of places with the
same lag, found at one length, and long texts take time in proportion to their
length but for a logarithm.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslab.llm.text import slices, text_bytes

#: Fewest words and periods of a run. The lag scan needs three periods at least.
WORDS, PERIODS = 24, 3

#: Splitting ends after reading so many times the text's words, even where rounds still take off a few.
#: The scan finds the same runs in what is left.
READINGS = 64

_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def frequent_segments(words: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which entries of ``words`` (numbers that stand for words) may be in runs.

    ``place`` ascends; where it leaves a gap, a segment ends.
    """
    left, budget, kinds = np.arange(len(words)), READINGS * len(words), int(words.max(initial=0)) + 1
    while len(left) and budget > 0:
        budget -= len(left)
        segment = np.cumsum(np.diff(place[left], prepend=place[left[0]]) > 1)
        left_before = len(left)
        left = left[np.bincount(segment)[segment] >= WORDS]
        if len(left) == left_before:
            _, which, times = np.unique(segment * kinds + words[left], return_inverse=True, return_counts=True)
            left = left[times[which] >= PERIODS]
            if len(left) == left_before:
                break
    return left


def lag_scan(words: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Rows of (place, length, period), one for each run in the segments of ``words``."""
    ends = np.append(np.flatnonzero(np.diff(place) > 1), len(place) - 1) if len(place) else place
    room = ends[np.searchsorted(ends, np.arange(len(place)))] - np.arange(len(place)) + 1  # words up to the segment's end
    longest = int(room.max(initial=0))
    kind, live, size, found = words.astype(np.int64), np.arange(len(words)), 1, []
    while len(live) and PERIODS * (size // 2 + 1) <= longest:
        # ``kind`` tells sequences of ``size`` words apart, at the places ``live``.
        order = live[np.argsort(kind[live], kind="stable")]
        same = kind[order[1:]] == kind[order[:-1]]
        lag = np.zeros(len(words), np.int64)
        lag[order[:-1][same]] = np.diff(place[order])[same]
        at = live[(lag[live] > size // 2) & (lag[live] <= size)]
        first = np.flatnonzero((np.diff(place[at], prepend=-2) != 1) | (np.diff(lag[at], prepend=0) != 0))
        if len(first):
            last = np.append(first[1:], len(at)) - 1
            period = lag[at[first]]
            length = place[at[last]] - place[at[first]] + size + period
            run = length >= np.maximum(WORDS, PERIODS * period)
            found.append(np.stack([place[at[first]], length, period], 1)[run])
        # Only sequences that occur again can be the halves of one twice as long that does.
        again = np.zeros(len(words), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        live = live[again[live] & (room[live] >= 2 * size)]
        live = live[again[live + size]]
        longer = np.zeros(len(words), np.int64)
        longer[live] = np.unique(kind[live] * (int(kind.max()) + 1) + kind[live + size], return_inverse=True)[1]
        kind, size = longer, 2 * size
    return np.concatenate(found) if found else np.zeros((0, 3), np.int64)


def _text_runs(texts: list[list[bytes]]) -> list[np.ndarray]:
    """For each text, given as its words, the rows (start, length, period) of its runs by start and period."""
    sizes = np.array([len(t) for t in texts])
    words = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode().indices.to_numpy()
    begins = np.cumsum(sizes) - sizes + np.arange(len(texts))  # one place is left free between texts
    place = np.arange(len(words)) + np.repeat(np.arange(len(texts)), sizes)
    left = frequent_segments(words, place)
    runs = lag_scan(words[left], place[left])
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    cuts = np.searchsorted(runs[:, 0], begins)
    return [r - [b, 0, 0] for r, b in zip(np.split(runs, cuts[1:]), begins)]


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    if len(runs):
        keep = np.ones(len(words), bool)
        for start, length, period in runs.tolist():
            keep[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(keep).tolist()]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The runs of each text, and the text with only the first period of each.

    Returns ``key``, ``n_words``, ``runs`` (array of start, length and period
    in words, by start, then period) and ``collapsed`` (the kept words, joined
    by single spaces). Words are what white space separates, case kept.

    There is one row for each input row, repeated and null keys included. A
    null or empty text has no words, no runs and an empty collapsed text. Very
    long texts are read whole; a task needs memory for the longest one.
    """

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1):
            data, bounds = text_bytes(part.column(1))
            raw = data.tobytes()
            texts = [raw[a:b].split() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            runs = _text_runs(texts)
            flat = np.concatenate(runs)
            entries = pa.StructArray.from_arrays([pa.array(c) for c in flat.T], fields=list(_RUNS.value_type))
            offsets = np.cumsum([0, *map(len, runs)], dtype=np.int32)
            collapsed = pa.array(list(map(_collapsed, texts, runs)), pa.binary()).cast(pa.string())
            columns = [part.column(0), pa.array([len(t) for t in texts], pa.int64()), pa.ListArray.from_arrays(offsets, entries), collapsed]
            yield pa.RecordBatch.from_arrays(columns, ["key", "n_words", "runs", "collapsed"])

    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, n_words long, runs array<struct<start long, length long, period long>>, collapsed string"
    found = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(find, schema)
    return found.withColumnRenamed("key", key)


def run_digest(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """The strongest run of each text, and digests of all its runs and of its collapsed text.

    ``found`` comes from ``periodic_runs``. The strongest run has most periods;
    of several, it is the one that starts first, then the one of the shortest
    period. A text without runs has nulls there.
    """
    ranked = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("a"), (-r["period"]).alias("b"), r.alias("run")))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    best = F.col("best")
    return found.select("*", F.array_max(ranked)["run"].alias("best")).select(
        key,
        F.size("runs").cast("long").alias("n_runs"),
        *(best[c].alias(c) for c in ("start", "length", "period")),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
