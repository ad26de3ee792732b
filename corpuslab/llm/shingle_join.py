"""Documents with nearly the same word shingles: an exact, size-aware Jaccard join.

A document is the set of its five-word shingles. Sets that link share most of
their shingles, and most documents share hardly any, so a first pass counts in
how many different sets each shingle occurs and lets go of every set with too
few shared ones. Equal sets count once throughout.

The rest is joined by size. A small set lists all its subsets of the size that
a link needs: sets with a subset in common are linked, without any comparison.
A large set has too many subsets; it is looked up in inverted lists of its
rarest shingles, of which linked sets have one in common. The boundary is the
size at which all sets together cost least.

What is asked for is which documents hang together, so a list never gives all
its pairs. Each list's member with the fewest shingles of its own is compared
with the others; what it doesn't connect is compared pair by pair, as far as
the numbers of shingles shared with that member and with others allow a link.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslab.llm.components import components
from corpuslab.llm.packed import PACKED, dealt, gathered
from corpuslab.llm.text import mix, slices, text_bytes, words
from corpuslab.session import cut_lineage

#: Words in a shingle; a link needs 100 * intersection >= SIMILAR * union.
SHINGLE, SIMILAR = 5, 80

_FACTORS = np.random.default_rng(5).integers(1, 1 << 63, SHINGLE + 1, dtype=np.uint64) | np.uint64(1)


def needed(a: int, b: int) -> int:
    """The fewest common elements of linked sets of ``a`` and ``b`` elements."""
    return -(-SIMILAR * (a + b) // (100 + SIMILAR))


def shingle_sets(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Each text's different shingles as sorted 64-bit values; of fewer words, the whole sequence; of none, nothing."""
    hashes, first = words(data, bounds)
    n = max(len(hashes) - SHINGLE + 1, 0)
    values = np.zeros(n, np.uint64)
    for k in range(SHINGLE):
        values += hashes[k : k + n] * _FACTORS[k]
    values, out = mix(values), []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= SHINGLE:
            own = np.sort(values[a : b - SHINGLE + 1])
            out.append(own[np.append(True, own[1:] != own[:-1])])
        elif b > a:
            out.append(mix(np.sum(hashes[a:b] * _FACTORS[: b - a], keepdims=True, dtype=np.uint64) + _FACTORS[-1] * np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def _name(shingles: np.ndarray) -> int:
    """A number that equal sets share."""
    return int(np.sum(mix(shingles + np.uint64(len(shingles))), dtype=np.uint64).astype(np.int64))


def document_sets(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, the number of its shingles, and ``set_id``, which equal sets share (null for none); one row a document."""

    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1):
            sets = shingle_sets(*text_bytes(part.column(1)))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(list(map(len, sets)), pa.int64()), pa.array([_name(s) if len(s) else None for s in sets], pa.int64())], ["key", "n_shingles", "set_id"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(measured, f"key {kind}, n_shingles long, set_id long").withColumnRenamed("key", key)


def shared_shingles(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """The sets that may link: ``name``, ``n`` and their shingles that occur in other sets too, rarest first.

    Shingles are dealt out by value to count them, and those in more than one
    set go back to their sets. A set whose shared shingles are too few for any
    link is left out. Rows travel as packed arrays.
    """
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)

    def shingled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 0):
            sets = {_name(s): s for s in shingle_sets(*text_bytes(part.column(0))) if len(s)}
            if sets:
                lengths = np.array(list(map(len, sets.values())))
                values = np.concatenate(list(sets.values()))
                yield dealt(parts, (values % np.uint64(parts)).astype(np.int64), np.repeat(np.array(list(sets), np.int64), lengths), np.repeat(lengths, lengths).astype(np.uint32), values)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, sizes, values, _ in gathered(batches):
            order = np.argsort(values)
            names, sizes, values = names[order], sizes[order], values[order]
            again = values[1:] == values[:-1]
            some = np.append(again, False) | np.append(False, again)
            names, sizes, values = names[some], sizes[some], values[some]
            order = np.lexsort((names, values))
            names, sizes, values = names[order], sizes[order], values[order]
            new = np.append(True, (values[1:] != values[:-1]) | (names[1:] != names[:-1]))[: len(values)]  # equal sets count once
            names, sizes, values = names[new], sizes[new], values[new]
            starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])
            times = np.repeat(np.diff(np.append(starts, len(values))), np.diff(np.append(starts, len(values)))).astype(np.uint32)
            keep = np.flatnonzero(times > 1)
            keep = keep[np.argsort(names[keep], kind="stable")]
            if len(keep):
                yield dealt(parts, names[keep].astype(np.uint64).__mod__(np.uint64(parts)).astype(np.int64), names[keep], sizes[keep], values[keep], times[keep])

    def returned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, sizes, values, times in gathered(batches):
            order = np.lexsort((values, times, names))
            names, sizes, values = names[order], sizes[order], values[order]
            starts = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
            ends = np.append(starts[1:], len(names))
            enough = 100 * (ends - starts) >= SIMILAR * sizes[starts].astype(np.int64)
            rows = [(int(names[a]), int(sizes[a]), values[a:b].tobytes()) for a, b in zip(starts[enough].tolist(), ends[enough].tolist())]
            for i in range(0, len(rows), 2000):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[i : i + 2000]), (pa.int64(), pa.int64(), pa.binary()))], ["name", "n", "shared"])

    spread = docs.select(text).mapInArrow(shingled, PACKED).repartition(parts, "part")
    back = spread.mapInArrow(counted, PACKED).repartition(parts, "part")
    return back.mapInArrow(returned, "name long, n long, shared binary")


def _subsets(n: int) -> int:
    """How many subsets a set of ``n`` lists."""
    return sum(comb(n, needed(n, m)) for m in range(n * SIMILAR // 100, n * 100 // SIMILAR + 1) if min(n, m) >= needed(n, m))


def boundary(sizes: DataFrame, most: int = 16) -> int:
    """The largest size of a small set: where subsets and inverted lists together cost least.

    A subset costs one row; an inverted list's entry costs one, and comparing
    a set about twice its size.
    """
    counts = {r["n"]: r["count"] for r in sizes.filter(F.col("n") <= 2 * most).groupBy("n").count().collect()}
    lists = lambda n: n - needed(n, n) + 1 + 2 * n
    cost = lambda b: sum(c * _subsets(n) for n, c in counts.items() if n <= b) + sum(c * lists(n) for n, c in counts.items() if n > b * SIMILAR // 100)
    return min(range(1, most + 1), key=cost)


def _small_links(sets: DataFrame, largest: int) -> DataFrame:
    """Links among sets of at most ``largest`` shingles, by the subsets that they share."""

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, n, shared in zip(*(c.to_pylist() for c in batch.columns)):
                values = sorted(np.frombuffer(shared, np.uint64).tolist())
                for m in range(-(-n * SIMILAR // 100), n * 100 // SIMILAR + 1):
                    rows += [(name, n, min(n, m), max(n, m), hash(s)) for s in combinations(values, needed(n, m))]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["name", "n", "low", "high", "subset"])

    subsets = sets.filter(F.col("n") <= largest).select("name", "n", "shared").mapInArrow(listed, "name long, n long, low long, high long, subset long")
    # Sets of both sizes link across. Each goes to the first of the other size, which joins them all.
    firsts = subsets.groupBy("low", "high", "subset").agg(
        F.min(F.when(F.col("n") == F.col("low"), F.col("name"))).alias("of_low"), F.min(F.when(F.col("n") == F.col("high"), F.col("name"))).alias("of_high")
    )
    other = F.when(F.col("n") == F.col("low"), F.col("of_high")).otherwise(F.col("of_low"))
    return subsets.join(firsts, ["low", "high", "subset"]).select(F.col("name").alias("a"), other.alias("b")).filter("a <> b").distinct()


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """How many shingles the sets of each pair ``a, b`` have in common, and whether they link."""

    def linked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            common, links = [], []
            for n, m, x, y in zip(*(batch.column(c).to_pylist() for c in range(2, 6))):
                both = np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)])
                both.sort()
                common.append(int(np.count_nonzero(both[1:] == both[:-1])))
                links.append(common[-1] >= needed(n, m))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(common, pa.int64()), pa.array(links, pa.bool_())], ["a", "b", "common", "links"])

    own = lambda c, n, s: sets.select(F.col("name").alias(c), F.col("n").alias(n), F.col("shared").alias(s))
    both = pairs.join(own("b", "m", "y"), "b").join(own("a", "n", "x"), "a")
    return both.select("a", "b", "n", "m", "x", "y").mapInArrow(linked, "a long, b long, common long, links boolean")


def _list_links(sets: DataFrame, smallest: int) -> DataFrame:
    """Enough links among sets of at least ``smallest`` shingles to connect what links connect."""

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, sizes, shared = (c.to_pylist() for c in batch.columns)
            values = [np.frombuffer(s, np.int64) for s in shared]
            # The rarest n - needed + 1 shingles; those that no other set has come first and need no list.
            heads = [v[: max(len(v) - needed(n, n * SIMILAR // 100 + (n * SIMILAR % 100 > 0)) + 1, 0)] for v, n in zip(values, sizes)]
            count = list(map(len, heads))
            columns = [np.repeat(np.array(c, np.int64), count) for c in (names, sizes, list(map(len, values)))]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(heads) if heads else [], pa.int64()), *(pa.array(c, pa.int64()) for c in columns)], ["shingle", "name", "n", "m"])

    large = sets.filter(F.col("n") >= smallest)
    lists = cut_lineage(large.select("name", "n", "shared").mapInArrow(listed, "shingle long, name long, n long, m long"))
    # A pair can link only if each has enough shared shingles (m) for both sizes.
    may = lambda x, y: (100 + SIMILAR) * F.least(F.col(f"{x}.m"), F.col(f"{y}.m")) >= SIMILAR * (F.col(f"{x}.n") + F.col(f"{y}.n"))
    lead = lists.groupBy("shingle").agg(F.min_by(F.struct("name", "n", "m"), F.struct((F.col("n") - F.col("m")) / F.col("n"), "name")).alias("lead"), F.count("*").alias("size")).filter("size > 1")
    first = lists.alias("x").join(lead.select("shingle", "lead.*").alias("y"), "shingle").filter((F.col("x.name") != F.col("y.name")) & may("x", "y"))
    # Of several leads the one met in most lists is compared.
    often = first.groupBy(F.col("x.name").alias("a"), F.col("y.name").alias("b")).count()
    tried = often.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
    compared = cut_lineage(_compared(tried, large))
    links = compared.filter("links").select("a", "b")
    groups = components(links)
    with_lead = lists.join(compared.select(F.col("a").alias("name"), F.col("b").alias("lead"), "common"), "name", "left")
    placed = cut_lineage(
        with_lead.join(groups, F.col("name") == F.col("id"), "left").select(
            "shingle", "name", "n", "m", F.coalesce("component", "name").alias("group"), F.coalesce("lead", "name").alias("lead"), F.coalesce("common", "m").alias("common")
        )
    )
    # Two sets share at most what both have of one lead, and of the rest what the lesser has.
    most = F.least("x.common", "y.common") + F.least(F.col("x.m") - F.col("x.common"), F.col("y.m") - F.col("y.common"))
    can = (100 + SIMILAR) * most >= SIMILAR * (F.col("x.n") + F.col("y.n"))
    open_lists = placed.groupBy("shingle").agg(F.min("group").alias("g"), F.max("group").alias("h")).filter("g <> h").select("shingle")
    left = cut_lineage(placed.join(open_lists, "shingle"))
    # Sets with one lead meet once through it; others meet in their lists.
    apart = (F.col("x.name") < F.col("y.name")) & (F.col("x.group") != F.col("y.group")) & may("x", "y")
    led = left.drop("shingle").distinct()
    by_lead = led.alias("x").join(led.alias("y"), "lead").filter(apart & can)
    by_list = left.alias("x").join(left.alias("y"), "shingle").filter(apart & (F.col("x.lead") != F.col("y.lead")))
    rest = by_lead.select(F.col("x.name").alias("a"), F.col("y.name").alias("b")).unionByName(by_list.select(F.col("x.name").alias("a"), F.col("y.name").alias("b"))).distinct()
    return links.unionByName(_compared(rest, large).filter("links").select("a", "b"))


def near_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of each document.

    The component is the smallest key that links reach, the document's own
    included. Documents without words have no shingles and are alone. One row
    is returned for each input row; rows that share a key keep it, and a null
    key takes part but names a component only if all its keys are null.
    """
    sets = cut_lineage(shared_shingles(docs, text=text))
    largest = boundary(sets)
    links = _small_links(sets, largest).unionByName(_list_links(sets, largest * SIMILAR // 100 + 1))
    groups = components(links)
    rows = cut_lineage(document_sets(docs, key=key, text=text))
    names = rows.filter("set_id is not null").groupBy("set_id").agg(F.min(key).alias("least"))
    named = names.join(groups, F.col("set_id") == F.col("id"), "left").select("set_id", "least", F.coalesce("component", "set_id").alias("group"))
    least = named.groupBy("group").agg(F.min("least").alias("component_id"))
    found = named.join(least, "group").select("set_id", "component_id")
    return rows.join(found, "set_id", "left").select(key, "n_shingles", F.coalesce("component_id", key).alias("component_id"))
