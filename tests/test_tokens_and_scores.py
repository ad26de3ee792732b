"""Tokenizer cases and a small golden corpus for counts, tf-idf, ties and pairs."""

import math

import pytest
from collected import rows
from pyspark.sql import functions as F
from corpuslab.operators import graph, ranking
from corpuslab.operators.frequency import document_totals, term_counts, tf_idf
from corpuslab.operators.tokens import next_token_pairs, remove_stop_words, tokenize_ngrams, tokenize_words

TOKEN_CASES = [
    ("It's it’s dogs'", ["it's", "it’s", "dogs"]),
    ("_very_ well-known café", ["_very_", "well", "known", "café"]),
    ("3.14 1,000 2nd v1.2 a.1", ["3.14", "1,000", "2nd", "v1.2", "a", "1"]),
    ("U.S.A. K.'s", ["u.s.a", "k", "s"]),
    ("a@b.com 10.0.0.1", ["a", "b.com", "10.0.0.1"]),
    ("", []),
    (None, []),
    ("... -- !!", []),
]


@pytest.mark.parametrize("text,expected", TOKEN_CASES)
def test_tokenizer_cases(spark, text, expected):
    df = spark.createDataFrame([(1, text)], "id long, text string")
    got = [r["word"] for r in tokenize_words(df).orderBy("pos").collect()]
    assert got == expected


def test_tokenizer_handles_very_long_words(spark):
    df = spark.createDataFrame([(1, "x" * 200_000 + " tail")], "id long, text string")
    got = tokenize_words(df).select(F.length("word").alias("n")).orderBy("n").collect()
    assert [r["n"] for r in got] == [4, 200_000]


GOLDEN = [
    ("X", "a", 0, "The red fox and the red fox."),
    ("X", "a", 1, "Red fox"),
    ("X", "b", 0, "Red fox and blue owl"),
    ("X", "b", 1, "sings in 1915"),
    ("Y", "c", 0, "Blue owl, owl and the _fox_"),
    ("Y", "c", 1, ""),
    ("Y", "c", 2, "and the café and red"),
]


@pytest.fixture()
def golden(spark):
    lines = spark.createDataFrame(GOLDEN, "author string, doc string, line_no long, text string")
    stop = spark.createDataFrame([("the",), ("and",), ("in",)], "word string")
    toks = tokenize_words(lines, keys=["author", "doc", "line_no"])
    kept = remove_stop_words(toks, stop)
    return lines, stop, toks, kept


def test_golden_counts_and_tf_idf(golden):
    _, _, toks, kept = golden
    assert toks.count() == 28
    assert kept.count() == 18
    totals = {r["doc"]: r["total"] for r in document_totals(term_counts(kept, "doc"), "doc").collect()}
    assert totals == {"a": 6, "b": 6, "c": 6}
    scored = {(r["doc"], r["word"]): r for r in tf_idf(term_counts(kept, "doc"), "doc").collect()}
    assert scored[("a", "fox")]["n"] == 3
    assert scored[("a", "fox")]["tf_idf"] == pytest.approx(0.5 * math.log(1.5))
    assert scored[("a", "red")]["tf_idf"] == 0
    assert scored[("b", "1915")]["tf_idf"] == pytest.approx(math.log(3) / 6)
    assert scored[("c", "owl")]["tf_idf"] == pytest.approx(2 / 6 * math.log(1.5))
    for doc in "abc":
        assert sum(r["tf"] for k, r in scored.items() if k[0] == doc) == pytest.approx(1.0)


def test_top_k_keeps_ties(golden):
    _, _, _, kept = golden
    scored = tf_idf(term_counts(kept, "doc"), "doc")
    per_doc = ranking.top_with_ties(scored, "tf_idf", 1, "doc")
    assert per_doc.count() == 5
    overall = ranking.top_with_ties(scored.select("doc", "word", "tf_idf"), "tf_idf", 2)
    assert overall.count() == 5
    ranks = sorted(r["rank"] for r in per_doc.collect())
    assert ranks == [1, 1, 1, 1, 1]


def test_top_k_matches_sql_rank_on_random_data(spark):
    import random

    rnd = random.Random(7)
    data = [(rnd.randint(0, 5), f"w{i}", float(rnd.randint(0, 6))) for i in range(400)]
    df = spark.createDataFrame(data, "g int, word string, s double")
    for k in (1, 3, 10):
        got = rows(ranking.top_with_ties(df, "s", k, "g").select("g", "word", "s", "rank"))
        df.createOrReplaceTempView("t")
        want = rows(
            df.sparkSession.sql(
                f"SELECT g, word, s, rank FROM (SELECT *, rank() OVER (PARTITION BY g ORDER BY s DESC) AS rank FROM t) WHERE rank <= {k}"
            )
        )
        assert got == want


def test_scoped_tf_idf(golden):
    _, _, _, kept = golden
    counts = term_counts(kept, ["author", "doc"])
    scored = {(r["doc"], r["word"]): r["tf_idf"] for r in tf_idf(counts, "doc", scope="author").collect()}
    for w in ["1915", "blue", "owl", "sings"]:
        assert scored[("b", w)] == pytest.approx(math.log(2) / 6)
    assert all(v == 0 for k, v in scored.items() if k[0] != "b" or k[1] in {"fox", "red"})


def test_pairs_then_filter_and_filter_then_pairs(golden):
    lines, stop, _, kept = golden
    pairs = tokenize_ngrams(lines, keys=["author", "doc", "line_no"])
    clean = remove_stop_words(pairs, stop, cols=("word1", "word2"))
    got = sorted((r["doc"], r["word1"], r["word2"]) for r in clean.collect())
    assert got == sorted([
        ("a", "red", "fox"), ("a", "red", "fox"), ("a", "red", "fox"),
        ("b", "red", "fox"), ("b", "blue", "owl"),
        ("c", "blue", "owl"), ("c", "owl", "owl"),
    ])
    bridged = next_token_pairs(kept, by=["doc"], order=["line_no", "pos"])
    got = sorted((r["doc"], r["word1"], r["word2"]) for r in bridged.collect())
    assert got == sorted([
        ("a", "red", "fox"), ("a", "fox", "red"), ("a", "red", "fox"), ("a", "fox", "red"), ("a", "red", "fox"),
        ("b", "red", "fox"), ("b", "fox", "blue"), ("b", "blue", "owl"), ("b", "owl", "sings"), ("b", "sings", "1915"),
        ("c", "blue", "owl"), ("c", "owl", "owl"), ("c", "owl", "_fox_"), ("c", "_fox_", "café"), ("c", "café", "red"),
    ])


def test_golden_graph(golden, spark):
    lines, stop, _, _ = golden
    pairs = remove_stop_words(tokenize_ngrams(lines, keys=["doc", "line_no"]), stop, cols=("word1", "word2"))
    counts = pairs.groupBy("doc", "word1", "word2").agg(F.count("*").alias("n"))
    edges = graph.bigram_edges(counts, min_n=0, group="doc")
    assert edges.count() == 5  # distinct (doc, pair) rows
    deg = {r["word"]: r["degree"] for r in graph.degrees(edges).collect()}
    assert sum(deg.values()) == 2 * edges.count()
    comps = graph.components(edges)
    labels = {r["word"]: r["component"] for r in comps.collect()}
    assert labels == {"red": "fox", "fox": "fox", "blue": "blue", "owl": "blue"}
    largest = graph.main_component(edges, comps, "largest", group="doc")
    assert {r["component"] for r in largest.collect()} == {"blue"}
    first = graph.main_component(edges, comps, "first", group="doc")
    assert {r["component"] for r in first.collect()} == {"fox"}


def test_next_token_pairs_match_brute_force(spark):
    import random

    rnd = random.Random(17)
    rows = []
    for doc in ["a", "b", None]:
        for line_no in rnd.sample(range(200), 60):
            # Some rows keep no tokens at all (as after stop-word removal).
            for pos in sorted(rnd.sample(range(12), rnd.randint(0, 4))):
                rows.append((doc, line_no, pos, f"w{rnd.randint(0, 9)}"))
    tokens = spark.createDataFrame(rows, "doc string, line_no long, pos int, word string").repartition(5)
    got = sorted(
        (r["doc"] or "", r["line_no"], r["pos"], r["word1"], r["word2"])
        for r in next_token_pairs(tokens, by=["doc"], order=["line_no", "pos"]).collect()
    )
    want = []
    for doc in ["a", "b", None]:
        seq = sorted((ln, p, w) for d, ln, p, w in rows if d == doc)
        want += [(doc or "", ln, p, w, seq[i + 1][2]) for i, (ln, p, w) in enumerate(seq[:-1])]
    assert got == sorted(want)
