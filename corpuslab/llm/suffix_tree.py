"""Language-model scores from a probabilistic suffix tree.

The tree's states are contexts of up to ``DEPTH`` characters (bytes of the
lower-cased text, its words divided by single spaces). A context is a candidate
if it makes up at least ``RAREST`` of all training text, which bounds their
number, and it stays if what follows it differs enough from what follows its
longest shorter context. Each state's next-symbol distribution is smoothed with
that shorter context's. A character is scored in the state of its longest
context in the tree.

For comparison every text also gets its score by single words' frequencies.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslab.llm.packed import PACKED, dealt, gathered
from corpuslab.llm.text import LOWER, SPACE, mix, slices, text_bytes, words
from corpuslab.session import cut_lineage

#: Most characters in a context; least share of the training text, and least number, of a context's places.
DEPTH, RAREST, FEWEST = 5, 2e-6, 3

#: A context stays if its places gain at least so many bits altogether over the shorter context.
GAIN = 6.0

#: Taken off every count for symbols that were not seen in a state.
DISCOUNT = 0.6

#: Ends a text and, repeated, stands before it.
END = 10

_SYMBOL = np.uint64(8)


def rendered(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts as the model reads them, ``DEPTH`` end signs before each and one behind, and where each begins with those."""
    inside, doc = ~SPACE[data], np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    start = inside.copy()
    start[1:] &= ~inside[:-1] | (doc[1:] != doc[:-1])
    begins = np.flatnonzero(start)
    start[begins[np.append(True, doc[begins[1:]] != doc[begins[:-1]])[: len(begins)]]] = False  # no space before a text's first word
    place = np.cumsum(inside) - inside + np.cumsum(start) + doc * (DEPTH + 1) + DEPTH
    sizes = np.bincount(doc[inside], minlength=len(bounds) - 1) + np.bincount(doc[start], minlength=len(bounds) - 1) + DEPTH + 1
    cuts = np.append(0, np.cumsum(sizes))
    out = np.full(cuts[-1], 32, np.uint8)
    out[place[inside]] = LOWER[data[inside]]
    out[cuts[1:] - 1] = END
    for i in range(DEPTH):
        out[cuts[:-1] + i] = END
    return out, cuts


def _places(text: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``DEPTH`` characters before each scored character and itself, as one number, and its text."""
    n = len(text) - DEPTH
    codes = np.zeros(n, np.uint64)
    for i in range(DEPTH + 1):
        codes = codes << _SYMBOL | text[i : n + i]
    real = np.ones(n, bool)
    for i in range(DEPTH):
        later = cuts[1:-1] - DEPTH + i
        real[later[later >= 0]] = False  # the end signs before the next text
    own = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))[DEPTH:]
    return codes[real], own[real]


def _summed(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(codes)
    codes, counts = codes[order], counts[order]
    first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[: len(codes)])
    return codes[first], np.add.reduceat(counts, first) if len(first) else counts


class _Table:
    """Values by 64-bit key, looked up for whole arrays."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, self.values, self.shift = np.append(keys, np.uint64(0)), np.append(values, np.nan), np.uint64(64 - max(8, int(4 * len(keys) + 1).bit_length()))
        slots = self._slot(keys)
        self.at = np.full(1 << (64 - int(self.shift)), len(keys), np.int32)
        self.at[slots] = np.arange(len(keys), dtype=np.int32)
        lost = np.flatnonzero(self.at[slots] != np.arange(len(keys)))  # their slot went to another key
        self.more = _Table(keys[lost], values[lost]) if len(lost) else None

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Each key's value, nan for none."""
        at = self.at[self._slot(keys)]
        out = np.where(self.keys[at] == keys, self.values[at], np.nan)
        if self.more:
            rest = np.flatnonzero(np.isnan(out) & (at < len(self.keys) - 1))
            out[rest] = self.more(keys[rest])
        return out


@dataclass
class SuffixTree:
    """For each length of context: log10 probabilities of what was seen to follow, and of falling back to a shorter context."""

    seen: list[_Table]
    back: list[_Table]
    states: int

    @classmethod
    def grown(cls, grams: list[tuple[np.ndarray, np.ndarray]]) -> SuffixTree:
        """``grams[k]``: codes of contexts of ``k`` characters with the next one, and their counts."""
        seen, back, states = [], [], 0
        for depth, (codes, counts) in enumerate(grams):
            context, own = np.unique(codes >> _SYMBOL, return_inverse=True)
            total, kinds = np.bincount(own, counts, len(context)), np.bincount(own, minlength=len(context))
            shorter = np.full(len(codes), 1 / 256) if not depth else 10 ** cls(seen, back, 0).log_p(codes & np.uint64((1 << 8 * depth) - 1), depth - 1)
            p = (counts - DISCOUNT + DISCOUNT * kinds[own] * shorter) / total[own]
            keep = np.full(len(context), not depth)
            keep |= np.bincount(own, counts * np.log2(p / shorter), len(context)) >= GAIN
            seen.append(_Table(codes[keep[own]], np.log10(p[keep[own]])))
            back.append(_Table(context[keep], np.log10(DISCOUNT * kinds / total)[keep]))
            states += int(keep.sum())
        return cls(seen, back, states)

    def log_p(self, codes: np.ndarray, depth: int = DEPTH) -> np.ndarray:
        """log10 of the probability of each code's last character after those before it."""
        out, left = np.zeros(len(codes)), np.arange(len(codes))
        for d in range(depth, -1, -1):
            part = codes[left] & np.uint64((1 << 8 * (d + 1)) - 1)
            found = self.seen[d](part) if d < len(self.seen) else np.full(len(part), np.nan)
            known = ~np.isnan(found)
            out[left[known]] += found[known]
            left = left[~known]
            if not len(left):
                return out
            fall = self.back[d](part[~known] >> _SYMBOL)
            out[left] += np.where(np.isnan(fall), 0, fall)  # no such state: nothing to fall back from
        out[left] -= np.log10(256)
        return out


def grow(texts: DataFrame) -> SuffixTree:
    """The tree of a table's column ``text``, all of it."""
    parts = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(codes: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
            for depth in range(DEPTH, -1, -1):
                place = (mix((codes >> _SYMBOL) + np.uint64(depth)) % np.uint64(parts)).astype(np.int64)
                yield dealt(parts, place, np.full(len(codes), depth), np.zeros(len(codes), np.uint32), codes, counts.astype(np.uint32))
                codes, counts = _summed(codes & np.uint64((1 << 8 * depth) - 1), counts)

        waiting, size = [], 0
        for part in slices(batches, 0):
            codes = np.sort(_places(*rendered(*text_bytes(part.column(0))))[0])
            first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
            waiting.append((codes[first], np.diff(np.append(first, len(codes)))))
            size += len(first)
            if size > 3_000_000:
                waiting = [_summed(*(np.concatenate(x) for x in zip(*waiting)))]
                size = len(waiting[0][0])
                if size > 1_500_000:
                    yield from packed(*waiting.pop())
                    size = 0
        if waiting:
            yield from packed(*_summed(*(np.concatenate(x) for x in zip(*waiting))))

    def added(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for depth, _, codes, counts in gathered(batches):
            for d in range(DEPTH + 1):
                own, n = _summed(codes[depth == d], counts[depth == d].astype(np.int64))
                if len(own):
                    _, of = np.unique(own >> _SYMBOL, return_inverse=True)
                    total = np.bincount(of, n)
                    some = total[of] >= FEWEST
                    yield pa.RecordBatch.from_arrays([pa.array([d], pa.int32()), pa.array([int(n.sum())]), *(pa.array([x[some].tobytes()]) for x in (own, n, total[of].astype(np.int64)))], ["depth", "places", "codes", "counts", "totals"])

    spread = texts.select("text").mapInArrow(counted, PACKED).repartition(parts, "part")
    tables = cut_lineage(spread.mapInArrow(added, "depth int, places long, codes binary, counts binary, totals binary"))
    places = tables.filter("depth = 0").agg(F.sum("places")).first()[0] or 0

    def frequent(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for depth, codes, counts, totals in zip(*(c.to_pylist() for c in batch.columns)):
                some = np.frombuffer(totals, np.int64) >= RAREST * places
                yield pa.RecordBatch.from_arrays([pa.array([depth], pa.int32()), *(pa.array([np.frombuffer(x, np.int64)[some].tobytes()]) for x in (codes, counts))], ["depth", "codes", "counts"])

    found: list[tuple[list, list]] = [([], []) for _ in range(DEPTH + 1)]
    for row in tables.select("depth", "codes", "counts", "totals").mapInArrow(frequent, "depth int, codes binary, counts binary").collect():  # at most 1 / RAREST contexts of each length
        found[row["depth"]][0].append(np.frombuffer(row["codes"], np.uint64))
        found[row["depth"]][1].append(np.frombuffer(row["counts"], np.int64))
    return SuffixTree.grown([(np.concatenate([np.zeros(0, np.uint64), *c]), np.concatenate([np.zeros(0, np.int64), *n])) for c, n in found])


def _text_name(hashes: np.ndarray) -> int:
    """A number that texts with the same words in the same order share."""
    order = mix(np.arange(1, len(hashes) + 1, dtype=np.uint64))
    return int(np.sum(mix(hashes + order), dtype=np.uint64).astype(np.int64))


#: The names under which a part's numbers of different words and of all words in training travel.
_DIFFERENT, _ALL = np.iinfo(np.int64).min, np.iinfo(np.int64).min + 1


def word_scores(texts: DataFrame) -> tuple[DataFrame, int, int]:
    """Scores by word frequencies for each different text with words of ``text, training``: ``name, logs, n_known``; training words and different ones.

    ``logs`` is the sum of log10(count + 0.1).
    """
    parts = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 0):
            hashes, first = words(*text_bytes(part.column(0)))
            names, sizes, values, times = [], [], [], []
            for a, b, training in zip(first[:-1].tolist(), first[1:].tolist(), part.column(1).to_pylist()):
                own = np.sort(hashes[a:b])
                new = np.flatnonzero(np.append(True, own[1:] != own[:-1])[: b - a])
                values.append(own[new])
                times.append(np.diff(np.append(new, b - a)))
                names.append(_text_name(hashes[a:b]))
                sizes.append((len(new), training))
            count = np.array([s for s, _ in sizes])
            values = np.concatenate(values).astype(np.uint64)
            yield dealt(parts, (values % np.uint64(parts)).astype(np.int64), np.repeat(np.array(names, np.int64), count), np.repeat(np.array([t for _, t in sizes], np.uint32), count), values, np.concatenate(times).astype(np.uint32))

    def looked_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, training, values, times in gathered(batches):
            order = np.lexsort((names, values))
            names, training, values, times = names[order], training[order], values[order], times[order].astype(np.int64)
            new = np.append(True, values[1:] != values[:-1])[: len(values)]
            if not len(new):
                continue
            count = np.add.reduceat(times * training, np.flatnonzero(new))
            seen = count[np.cumsum(new) - 1]
            once = np.append(True, new[1:] | (names[1:] != names[:-1]))  # copies of a text have the same scores
            own, of = np.unique(names[once], return_inverse=True)
            logs = np.append(np.bincount(of, (times * np.log10(seen + 0.1))[once]), [(count > 0).sum(), count.sum()]).astype(np.float64)
            known = np.append(np.bincount(of, (times * (seen > 0))[once]), [0, 0])
            own = np.append(own, [_DIFFERENT, _ALL])
            yield dealt(parts, (own.view(np.uint64) % np.uint64(parts)).astype(np.int64), own, np.zeros(len(own), np.uint32), logs.view(np.uint64), known.astype(np.uint32))

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, _, logs, known in gathered(batches):
            own, of = np.unique(names, return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(np.bincount(of, logs.view(np.float64))), pa.array(np.bincount(of, known).astype(np.int64))], ["name", "logs", "n_known"])

    back = texts.select("text", "training").mapInArrow(counted, PACKED).repartition(parts, "part").mapInArrow(looked_up, PACKED).repartition(parts, "part")
    scores = cut_lineage(back.mapInArrow(summed, "name long, logs double, n_known long"))
    totals = {r["name"]: int(r["logs"]) for r in scores.filter(F.col("name") <= _ALL).groupBy("name").agg(F.sum("logs").alias("logs")).collect()}  # at most two rows
    return scores.filter(F.col("name") > _ALL), totals.get(_ALL, 0), totals.get(_DIFFERENT, 0)


def text_scores(docs: DataFrame, training: Column, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of all texts by the tree and by word frequencies, both learned from the rows where ``training`` holds.

    ``score`` and ``base_score`` are log10 probabilities of the whole text,
    end included; ``n_tokens`` counts its words and the end, ``n_known`` those
    met in training, and ``train_tokens`` all training tokens. One row for
    each input row; a null or empty text is just its end.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).cast("int").alias("training"))
    tree = docs.sparkSession.sparkContext.broadcast(grow(texts.filter("training = 1")))
    base, tokens, different = word_scores(texts)
    ends = texts.filter("training = 1").count()  # every text has one end, so they are counted by rows
    tokens, different = tokens + ends, different + (ends > 0)

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1):
            data, bounds = text_bytes(part.column(1))
            codes, own = _places(*rendered(data, bounds))
            score = np.bincount(own, tree.value.log_p(codes), part.num_rows)
            hashes, first = words(data, bounds)
            names = [_text_name(hashes[a:b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names, pa.int64()), pa.array(np.diff(first) + 1), pa.array(score)], ["key", "name", "n_tokens", "score"])

    kind = docs.schema[key].dataType.simpleString()
    rows = texts.select("key", "text").mapInArrow(scored, f"key {kind}, name long, n_tokens long, score double")
    unit = float(np.log10(tokens + 0.1 * (different + 1)))
    known = F.coalesce("n_known", F.lit(0)) + F.lit(int(ends > 0))
    logs = F.coalesce("logs", F.lit(0.0)) + F.lit(float(np.log10(ends + 0.1)))
    return rows.join(base, "name", "left").select(
        F.col("key").alias(key), "n_tokens", known.cast("long").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"), (logs - F.col("n_tokens") * unit).alias("base_score"), "score"
    )
