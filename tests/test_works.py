"""Recognition by signature words, vocabulary richness and fixed expressions against plain Python.

All words are made up for the tests.
"""

import random
from collections import Counter
from math import log

import pytest

from corpuslab.plans import works
from corpuslab.session import cut_lineage


def test_recognition_equals_plain_python(spark):
    rng = random.Random(3)
    counts = Counter()
    for work in range(12):
        for _ in range(60):
            word = rng.choice([f"own{work % 9}", f"own{work % 9}b", *"abcdefgh"])
            counts[work, rng.random() < 0.5, word] += 1
    counts[20, True, "only here"] = 2
    counts[21, True, "a"] = 1
    counts[22, False, "a"] = 1
    rows = [(*key, n) for key, n in counts.items()]
    found = {r[0]: tuple(r)[1:] for r in works.recognise(spark.createDataFrame(rows, "work_id long, odd boolean, word string, n long")).collect()}

    odd = sorted({w for w, o, *_ in rows if o})
    totals, even = Counter(), Counter()
    for work, is_odd, _, n in rows:
        (totals if is_odd else even)[work] += n
    want = {}
    for work in odd:
        scores = []
        for w, is_odd, word, n in rows:
            if w == work and is_odd:
                score = n / totals[w] * log(len(odd) / sum(counts[v, True, word] > 0 for v in odd))
                scores += [(-round(score, 12), word)] if score > 0 else []
        best = [word for _, word in sorted(scores)[:3]]
        shares = [(-sum(counts[v, False, b] for b in best) / even[v], v) for v in even]
        match = min((s for s in shares if s[0] < 0), default=(0, None))[1]
        want[work] = (best, match, match == work)
    assert found == want
    assert found[20] == (["only here"], None, False)


def test_richness_equals_counting_every_window(spark):
    rng = random.Random(4)
    texts = {work: [rng.choice("abcdefghijkl"[: rng.randint(1, 12)]) for _ in range(n)] for work, n in enumerate([1, 6, 7, 8, 40, 300])}
    rows = [(work, i // 5 * 3, i % 5, w) for work, text in texts.items() for i, w in enumerate(text)]
    rng.shuffle(rows)
    got = works.richness(spark.createDataFrame(rows, "work_id long, line_no long, pos int, word string"), 7).collect()
    assert len(got) == len(texts)
    for work, tokens, windows, richness in got:
        every = [len(set(texts[work][i : i + 7])) / 7 for i in range(len(texts[work]) - 6)]
        assert (tokens, windows) == (len(texts[work]), len(every))
        assert richness == (pytest.approx(sum(every) / len(every)) if every else None)


def test_expressions_equal_plain_python(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(3), *rng.choice([("new", "york"), ("the", "sea"), tuple(rng.choices(["new", "york", "sea", "fog", "the"], k=2))])) for _ in range(400)]
    pairs += [(1, "sole", "pair")] * 5 + [(1, "rare", "pair")] * 4
    lexicon = spark.createDataFrame([("the",)], "word string")
    got = {(r[0], r[1]): tuple(r)[2:] for r in works.fixed_expressions(spark.createDataFrame(pairs, "work_id long, word1 string, word2 string"), lexicon).collect()}
    want = {}
    for a, b in {p[1:] for p in pairs}:
        cells = Counter((p[1] == a, p[2] == b) for p in pairs)
        side = lambda i, v: sum(n for c, n in cells.items() if c[i] == v)
        score = 2 * sum(n * log(n * len(pairs) / side(0, c[0]) / side(1, c[1])) for c, n in cells.items())
        n = cells[True, True]
        if n > 4 and n * len(pairs) > side(0, True) * side(1, True) and score > 10.83 and "the" not in (a, b):
            want[a, b] = (n, len({w for w, *p in pairs if p == [a, b]}), pytest.approx(score))
    assert got == want and ("new", "york") in got and ("sole", "pair") in got


def test_fixed_expressions_store_one_row_for_each_pair(spark, monkeypatch):
    """Fifty made-up works with the same two words: what is stored doesn't grow with the works."""
    stored = []
    monkeypatch.setattr(works, "cut_lineage", lambda df: stored.append(cut_lineage(df)) or stored[-1])
    pairs = spark.createDataFrame([(work, a, "b") for work in range(50) for a in "ac"], "work_id long, word1 string, word2 string")
    works.fixed_expressions(pairs, spark.createDataFrame([("the",)], "word string"))
    assert sorted(tuple(r) for r in stored[0].select("word1", "n", "works").collect()) == [("a", 50, 50), ("c", 50, 50)]
