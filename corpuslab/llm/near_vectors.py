"""Near-duplicate embeddings by NN-descent: neighbours of neighbours are likely neighbours.

Equal vectors are one node of the graph. First neighbours come from a few
random orders in which close vectors tend to stand together, cut into chunks of
fixed size. In each round every node's neighbours, both ways, are compared with
one another, and each keeps its closest. A node whose whole list is near enough
to link may have more such neighbours than the list holds, so its list doubles.

After two rounds a sample of vectors is compared with all others. What that
audit finds joins the graph, and while it shows that links are missing, rounds
go on, each with new random orders. What the graph connects is then compared in
full, in blocks of bounded size, so every vector's number of links is exact
within its component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from corpuslab.llm.components import components
from corpuslab.session import cut_lineage

#: Neighbours in a list at first, and at most while all of them link; random orders in a round; vectors in one of their chunks.
LIST, LONGEST, ORDERS, CHUNK = 8, 64, 6, 64

#: Vectors in each of an audit's two samples, and the share of its links that a sampled vector must have on average.
AUDITED, RECALL = 1024, 0.99

#: Rounds before the first audit, and rounds after which a search that still fails its audit is an error.
ROUNDS = (2, 60)

#: Vectors of one component that are compared with as many others at once.
BLOCK = 256

_Unit = Callable[[list[bytes]], np.ndarray]
_EDGES = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("near", pa.float64())])


def _valid(embeddings: DataFrame, key: str, vector: str, real: type) -> DataFrame:
    """``key`` and the vector's bytes as numbers of type ``real``; null for one that links with nothing."""

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for v in batch.column(1):
                x = np.array([np.nan if y is None else y for y in v.as_py()] if v.is_valid else [], np.float64)
                out.append((x + 0.0).astype(real).tobytes() if len(x) and np.isfinite(x).all() and x.any() else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], ["key", "vector"])

    return embeddings.select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector")).mapInArrow(packed, "key long, vector binary")


def _unit(vectors: list[bytes], real: type) -> np.ndarray:
    x = np.stack([np.frombuffer(v, real) for v in vectors]).astype(np.float64)
    x /= np.abs(x).max(1)[:, None]  # squares of very large or small numbers stay in range
    return x / np.sqrt((x * x).sum(1))[:, None]


def _closest(ids: np.ndarray, near: np.ndarray, keep: int) -> tuple[np.ndarray, ...]:
    """For each row of a similarity matrix its ``keep`` closest others."""
    near[ids[:, None] == ids] = -2
    keep = min(keep, len(ids))
    best = np.argpartition(near, -keep, 1)[:, -keep:]
    a, near = np.repeat(np.arange(len(ids)), keep), np.take_along_axis(near, best, 1).ravel()
    some = near > -2
    return ids[a[some]], ids[best.ravel()[some]], near[some]


def _sent(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)] if found else [pa.array([], f.type) for f in _EDGES], schema=_EDGES)


def _first_neighbours(nodes: DataFrame, unit: _Unit, bits: int, turn: int) -> DataFrame:
    """Edges between vectors that stand together in random orders, which are others in each ``turn``."""

    def ordered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(1).to_pylist()
            if vectors:
                x = unit(vectors)
                for order in range(ORDERS):
                    planes = np.random.default_rng((turn, order)).standard_normal((x.shape[1], bits))
                    place = ((x @ planes > 0) @ (1 << np.arange(bits))).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(x), order, np.int64) << 40 | place), *batch.columns], ["place", "id", "vector"])

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = [], []
        for batch in batches:
            ids += batch.column(1).to_pylist()
            vectors += batch.column(2).to_pylist()
            found = []
            while len(ids) >= CHUNK:
                x = unit(vectors[:CHUNK])
                found.append(_closest(np.array(ids[:CHUNK]), x @ x.T, LIST // 2))
                del ids[: CHUNK // 2], vectors[: CHUNK // 2]
            yield _sent(found)
        if len(ids) > 1:
            x = unit(vectors)
            yield _sent([_closest(np.array(ids), x @ x.T, LIST // 2)])

    placed = nodes.select("id", "vector").mapInArrow(ordered, "place long, id long, vector binary")
    return placed.repartitionByRange("place", "id").sortWithinPartitions("place", "id").mapInArrow(compared, "a long, b long, near double")


def _round(graph: DataFrame, nodes: DataFrame, unit: _Unit, longest: int, link: float) -> DataFrame:
    """Edges among the neighbours of each node; lists are ``LIST`` long, or up to ``longest`` while all in them link."""

    def joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for group in batch.column(0).to_pylist():
                if len(group) > 1:
                    x = unit([g["vector"] for g in group])
                    found.append(_closest(np.array([g["b"] for g in group]), x @ x.T, LIST // 2))
                if len(found) == 500:
                    yield _sent(found)
                    found = []
            yield _sent(found)

    both = graph.unionByName(graph.select(F.col("b").alias("a"), F.col("a").alias("b"), "near"))
    closest = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("near"), "b"))
    lists = both.distinct().withColumn("rank", closest).filter(F.col("rank") <= longest).filter((F.col("rank") <= 2 * LIST) | (F.col("near") >= link))
    members = lists.select("a", "b").unionByName(nodes.select(F.col("id").alias("a"), F.col("id").alias("b")))
    groups = members.join(nodes.select(F.col("id").alias("b"), "vector"), "b").groupBy("a").agg(F.collect_list(F.struct("b", "vector")).alias("group"))
    return groups.select("group").mapInArrow(joined, "a long, b long, near double")


def _kept(edges: DataFrame, longest: int, link: float) -> DataFrame:
    """Each node's closest neighbours: ``LIST``, or up to ``longest`` that link."""
    one = edges.groupBy("a", "b").agg(F.max("near").alias("near"))
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("near"), "b"))
    return cut_lineage(one.withColumn("rank", rank).filter(F.col("rank") <= longest).filter((F.col("rank") <= LIST) | (F.col("near") >= link)).drop("rank"))


def _audit(nodes: DataFrame, groups: DataFrame, unit: _Unit, link: float, turn: int) -> tuple[DataFrame, float]:
    """Links ``a, b`` between components that a sample of vectors shows to be missing, and the share of its links that are known.

    One sample is of all vectors and one has a vector of each component, so
    that a large group can't hide what is missing elsewhere. The share is the
    mean over vectors that have links, in the sample where it is lower.
    """
    placed = cut_lineage(nodes.select("id", "vector").join(groups, "id", "left").select("id", "vector", F.coalesce("component", "id").alias("component")))
    samples = [some.orderBy(F.xxhash64("id", F.lit(turn))).limit(AUDITED).collect() for some in (placed, placed.filter("id = component"))]
    ids, of = (np.array([r[c] for sample in samples for r in sample], np.int64) for c in ("id", "component"))
    x = unit([bytes(r["vector"]) for sample in samples for r in sample])

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, lost = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                own, component = part.column(0).to_numpy(), part.column(2).to_numpy()
                near = (unit(part.column(1).to_pylist()) @ x.T >= link) & (own[:, None] != ids)
                away = near & (component[:, None] != of)
                links += near.sum(0)
                lost += away.sum(0)
                i, j = np.nonzero(away)
                once = np.unique(np.stack([component[i], j]), axis=1, return_index=True)[1]  # one link connects two components
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids[j[once]], own[i[once]], *np.full((3, len(once)), -1))], names)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids, ids, np.arange(len(ids)), links, lost)], names)

    names = ["a", "b", "at", "links", "lost"]
    seen = cut_lineage(placed.mapInArrow(compared, "a long, b long, at long, links long, lost long"))
    counts = seen.filter("at >= 0").groupBy("at").agg(F.sum("links").alias("links"), F.sum("lost").alias("lost")).filter("links > 0").collect()  # a row for each sampled vector
    shares = [[1 - r["lost"] / r["links"] for r in counts if (r["at"] < len(samples[0])) == first] for first in (True, False)]
    return seen.filter("at < 0").select("a", "b"), min(float(np.mean(s)) if s else 1.0 for s in shares)


def _link_counts(groups: DataFrame, nodes: DataFrame, unit: _Unit, link: float) -> DataFrame:
    """``id, others``: how many vectors of other nodes each node links with, in its component."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for first, second, group in zip(*(c.to_pylist() for c in batch.columns)):
                x, own = unit([g["vector"] for g in group]), np.array([g["id"] for g in group], np.int64)
                copies, block = np.array([g["copies"] for g in group], np.int64), np.array([g["block"] for g in group])
                near = (x @ x.T >= link) & (own[:, None] != own)
                if first != second:  # within a block they are counted when it meets itself
                    near &= block[:, None] != block
                ids.append(own)
                counts.append(near @ copies)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids)), pa.array(np.concatenate(counts))], ["id", "others"])

    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = groups.join(blocks, "component").join(nodes, "id").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pairs = met.groupBy("component", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    return pairs.agg(F.collect_list(F.struct("id", "vector", "copies", "block")).alias("group")).select("first", "second", "group").mapInArrow(counted, "id long, others long").groupBy("id").agg(F.sum("others").alias("others"))


def near_duplicates(embeddings: DataFrame, *, key: str = "vec_id", vector: str = "embedding", link: float = 0.95) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` for each vector; those of cosine ``link`` or more link.

    A vector that is null, empty or zero or holds null or non-finite numbers
    links with nothing. ``component_id`` is the smallest key that links reach,
    and the vector that has it is ``kept``. Vectors must have one length.
    Repeated keys give repeated rows, each with its own vector's links; a null
    key is never the smallest. If links are still missing after many rounds,
    the search ends with an error instead of a part of the result.
    """
    real = np.float32 if isinstance(embeddings.schema[vector].dataType.elementType, FloatType) else np.float64
    unit = partial(_unit, real=real)
    rows = cut_lineage(_valid(embeddings, key, vector, real))
    same = rows.filter("vector is not null").groupBy("vector").agg(F.min("key").alias("key"), F.count("*").alias("copies"))
    nodes = cut_lineage(same.withColumn("id", F.monotonically_increasing_id()))
    count = nodes.count()
    graph = nodes.sparkSession.createDataFrame([], "a long, b long, near double")
    groups = graph.select(F.col("a").alias("id"), F.col("b").alias("component"))
    if count > 1:
        longest, bits, found = 2 * LIST, max(4, count.bit_length() - 2), graph.select("a", "b")
        for turn in range(ROUNDS[1]):
            if turn == 0 or turn >= ROUNDS[0]:
                graph = _kept(graph.unionByName(_first_neighbours(nodes, unit, bits, turn)), longest, link)
            graph = _kept(graph.unionByName(_round(graph, nodes, unit, longest, link)), longest, link)
            longest = min(2 * longest, LONGEST)
            if turn + 1 < ROUNDS[0]:
                continue
            groups = components(graph.filter(F.col("near") >= link).select("a", "b").unionByName(found))
            missing, recall = _audit(nodes, groups, unit, link, turn)
            if not missing.isEmpty():
                found = found.unionByName(missing)
                groups = components(graph.filter(F.col("near") >= link).select("a", "b").unionByName(found))
            if recall >= RECALL:
                break
        else:
            raise RuntimeError(f"near vectors: only {recall:.3f} of the links are known after {ROUNDS[1]} rounds")
    smallest = nodes.join(groups, "id").groupBy("component").agg(F.min("key").alias("smallest"))
    placed = nodes.join(_link_counts(groups, nodes, unit, link), "id", "left").join(groups.join(smallest, "component"), "id", "left")
    known = placed.select("vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("smallest", "key").alias("component_id"))
    out = rows.join(known, "vector", "left").select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "key").alias("component_id"))
    return out.withColumn("kept", F.col(key) == F.col("component_id"))
