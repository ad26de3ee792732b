"""Weak components against a plain union-find; chart statistics."""

import random

import pytest
from pyspark.sql import functions as F

from corpuslab.operators import graph, summaries


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in list(parent):
        members.setdefault(find(v), []).append(v)
    return {v: min(group) for group in members.values() for v in group}


def edge_frame(spark, pairs):
    return spark.createDataFrame(
        [(1, a, b, 5) for a, b in pairs], "work_id long, src string, dst string, n long"
    )


def test_long_path_cycle_and_self_loop(spark):
    path = [(f"p{i:03d}", f"p{i + 1:03d}") for i in range(199)]
    cycle = [(f"c{i}", f"c{(i + 1) % 7}") for i in range(7)]
    loop = [("solo", "solo")]
    comps = graph.components(edge_frame(spark, path + cycle + loop))
    got = {r["word"]: (r["component"], r["size"]) for r in comps.collect()}
    assert got["p199"] == ("p000", 200)
    assert got["c5"] == ("c0", 7)
    assert got["solo"] == ("solo", 1)
    assert len({c for c, _ in got.values()}) == 3


def test_components_equal_union_find_on_random_graphs(spark):
    rnd = random.Random(3)
    words = [f"w{i}" for i in range(120)]
    pairs = [(rnd.choice(words), rnd.choice(words)) for _ in range(90)]
    comps = graph.components(edge_frame(spark, pairs))
    got = {r["word"]: r["component"] for r in comps.collect()}
    assert got == union_find(pairs)


def test_summary_and_degrees(spark):
    pairs = [("a", "b"), ("a", "b"), ("b", "c"), ("d", "d")]
    edges = edge_frame(spark, pairs)
    comps = graph.components(edges)
    s = graph.graph_summary(edges, comps).first()
    assert (s["vertices"], s["edges"], s["components"], s["largest"]) == (4, 4, 2, 3)
    deg = {r["word"]: r["degree"] for r in graph.degrees(edges).collect()}
    assert deg == {"a": 2, "b": 3, "c": 1, "d": 2}
    empty = edges.where(F.lit(False))
    e = graph.graph_summary(empty, graph.components(empty)).first()
    assert tuple(e) == (0, 0, 0, 0)


def test_components_per_part(spark):
    df = spark.createDataFrame(
        [("s1", 1, "a", "b", 3), ("s1", 1, "c", "d", 3), ("s1", 2, "b", "c", 3), ("s2", 1, "a", "z", 3)],
        "series string, season_num int, src string, dst string, n long",
    )
    comps = graph.components(df, part=["series"])
    got = {(r["series"], r["word"]): r["component"] for r in comps.collect()}
    assert got[("s1", "d")] == "a" and got[("s2", "z")] == "a"
    main = graph.main_component(df, comps, "largest", part=["series"], group="season_num")
    assert main.where(F.col("series") == "s1").count() == 3


def test_histogram_bins(spark):
    df = spark.createDataFrame([(1, v) for v in [1.0, 2.0, 2.5, 3.0, 4.0, 5.0]], "g int, v double")
    got = {r["bin"]: r["words"] for r in summaries.histogram(df, "v", "g", bins=4, cap=4.0).collect()}
    assert got == {1: 1, 2: 2, 3: 1, 4: 1}


def test_box_summary(spark):
    df = spark.createDataFrame([("t", 1, float(v)) for v in [1, 2, 3, 4, 100]], "title string, topic int, v double")
    r = summaries.box_summary(df, "v", ["title", "topic"]).first()
    assert (r["q1"], r["median"], r["q3"], r["low"], r["high"], r["outliers"], r["count"]) == (
        2.0, 3.0, 4.0, 1.0, 4.0, 1, 5
    )


@pytest.mark.parametrize("k", [1, 5])
def test_sequence_number_is_dense_and_ordered(spark, k):
    from corpuslab.operators.ordering import sequence_number

    df = spark.range(0, 1000 * k).select((F.col("id") * 7 % 1003).alias("x"))
    got = sequence_number(df, ["x"], "seq").orderBy("seq").collect()
    assert [r["seq"] for r in got] == list(range(1, 1000 * k + 1))
    xs = [r["x"] for r in got]
    assert xs == sorted(xs)
