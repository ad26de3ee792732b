"""Word graphs from frequent bigrams: edges, components, degrees.

Edges are rows ``group…, src, dst, n``; the vertices are the words that occur
as ``src`` or ``dst``. Components ignore direction, multiplicity and groups
of edges. An optional ``part`` key list keeps separate graphs apart (for
example one graph per series): a vertex is then ``(part…, word)``.

Weak components use the large-star / small-star iteration (Kiveris et al.,
"Connected Components in MapReduce and Beyond"), which needs a logarithmic
number of rounds whatever the graph's diameter. Every round is a few joins
and aggregations; the edge set is checkpointed between rounds so lineage
stays short and a lost executor recomputes one round only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslab.session import cut_lineage


def bigram_edges(bigram_counts: DataFrame, min_n: int = 4, group: str = "work_id") -> DataFrame:
    """Pairs whose count exceeds ``min_n`` within their group, as graph edges.

    The threshold applies per group, so a pair frequent in two groups gives
    two parallel edges.
    """
    return bigram_counts.where(F.col("n") > F.lit(min_n)).select(
        group, F.col("word1").alias("src"), F.col("word2").alias("dst"), "n"
    )


def vertices(edges: DataFrame, part: Sequence[str] = ()) -> DataFrame:
    part = list(part)
    return edges.select(*part, F.explode(F.array("src", "dst")).alias("word")).distinct()


def degrees(edges: DataFrame, part: Sequence[str] = ()) -> DataFrame:
    """In-degree plus out-degree per word; parallel edges count, a self-loop twice."""
    part = list(part)
    return (
        edges.select(*part, F.explode(F.array("src", "dst")).alias("word"))
        .groupBy(*part, "word")
        .agg(F.count("*").alias("degree"))
    )


def _star_edges(edges: DataFrame, part: list[str]) -> DataFrame:
    """Distinct undirected non-loop edges as ``part…, hi, lo`` with ``lo < hi``."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(
            *part,
            F.greatest("src", "dst").alias("hi"),
            F.least("src", "dst").alias("lo"),
        )
        .distinct()
    )


def _large_star(e: DataFrame, part: list[str]) -> DataFrame:
    # m(u): the smallest of u and its neighbours; each larger neighbour v of u
    # is re-attached to m(u).
    sym = e.select(*part, F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        e.select(*part, F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    mins = sym.groupBy(*part, "u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        e.join(mins.withColumnRenamed("u", "lo"), part + ["lo"])
        .select(*part, "hi", F.col("m").alias("lo"))
        .distinct()
    )


def _small_star(e: DataFrame, part: list[str]) -> DataFrame:
    # For each u, all its smaller neighbours and u itself are attached to the
    # smallest of them.
    mins = e.groupBy(*part, "hi").agg(F.min("lo").alias("m"))
    joined = e.join(mins, part + ["hi"])
    moved = joined.where(F.col("lo") != F.col("m")).select(
        *part, F.col("lo").alias("hi"), F.col("m").alias("lo")
    )
    centre = joined.select(*part, "hi", F.col("m").alias("lo"))
    return moved.unionByName(centre).distinct()


def components(
    edges: DataFrame, part: Sequence[str] = (), max_rounds: int = 200
) -> DataFrame:
    """``part…, word, component, size`` for every vertex.

    ``component`` is the smallest word of the component (code point order);
    a vertex whose only edge is a self-loop is its own component. Raises if
    the iteration has not converged after ``max_rounds`` rounds.
    """
    part = list(part)
    e = cut_lineage(_star_edges(edges, part))
    for _ in range(max_rounds):
        nxt = cut_lineage(_small_star(_large_star(e, part), part))
        # Converged when no edge is present on one side only.
        diff = (
            e.withColumn("_old", F.lit(1))
            .join(nxt.withColumn("_new", F.lit(1)), part + ["hi", "lo"], "full_outer")
            .where(F.col("_old").isNull() | F.col("_new").isNull())
            .limit(1)
            .count()
        )
        e = nxt
        if diff == 0:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    label = e.groupBy(*part, F.col("hi").alias("word")).agg(F.min("lo").alias("component"))
    verts = vertices(edges, part)
    labelled = verts.join(label, part + ["word"], "left").select(
        *part, "word", F.coalesce("component", "word").alias("component")
    )
    sizes = labelled.groupBy(*part, "component").agg(F.count("*").alias("size"))
    return labelled.join(sizes, part + ["component"]).select(*part, "word", "component", "size")


def graph_summary(edges: DataFrame, comps: DataFrame) -> DataFrame:
    """One row: vertices, edges, components and the largest component's size."""
    e = edges.agg(F.count("*").alias("edges"))
    c = comps.agg(
        F.count("*").alias("vertices"),
        F.countDistinct("component").alias("components"),
        F.coalesce(F.max("size"), F.lit(0)).alias("largest"),
    )
    return c.select(
        F.col("vertices").cast("long"),
        e.select("edges").scalar().cast("long").alias("edges"),
        F.col("components").cast("long"),
        F.col("largest").cast("long"),
    )


def pick_component(
    edges: DataFrame,
    comps: DataFrame,
    pick: str = "largest",
    part: Sequence[str] = (),
    group: str = "work_id",
) -> DataFrame:
    """The chosen component label per part: ``part…, component``.

    ``largest``: most vertices, ties to the smallest label. ``first``: the
    component of the ``src`` of the first edge ordered by ``n`` descending,
    then ``group``, ``src``, ``dst``.
    """
    part = list(part)
    from corpuslab.operators.ranking import top_with_ties

    if pick == "largest":
        sizes = comps.select(*part, "component", "size").distinct()
        best = top_with_ties(sizes, "size", 1, part, "_r")
        return best.groupBy(*part).agg(F.min("component").alias("component"))
    if pick == "first":
        order = F.struct(
            (-F.col("n")).alias("a"), F.col(group).alias("b"), F.col("src").alias("c"), F.col("dst").alias("d")
        )
        first = edges.groupBy(*part).agg(F.min(order).alias("_o")).select(*part, F.col("_o.c").alias("word"))
        return first.join(comps, part + ["word"]).select(*part, "component")
    raise ValueError("pick must be 'largest' or 'first'")


def main_component(
    edges: DataFrame, comps: DataFrame, pick: str = "largest", part: Sequence[str] = (), group: str = "work_id"
) -> DataFrame:
    """Edges whose ``src`` lies in the picked component, with a ``component`` column."""
    part = list(part)
    chosen = pick_component(edges, comps, pick, part, group)
    members = comps.join(chosen, part + ["component"]).select(*part, F.col("word").alias("src"), "component")
    return edges.join(members, part + ["src"])
