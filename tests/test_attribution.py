"""Whose style a work is closest to, against plain Python. Word counts are made up for the tests."""

import random
from collections import Counter
from statistics import fmean, pstdev

import pytest

from corpuslab.operators import style
from corpuslab.plans import authors


def plain(counts, written, k):
    """Row for row what ``attribution`` returns, from lists."""
    works = sorted({w for w, *_ in counts})
    total, n = Counter(), Counter()
    for work, word, times in counts:
        total[work] += times
        n[word] += times
    top = [w for w in n if sum(n[v] > n[w] for v in n) < k]
    share = {(work, word): times / total[work] for work, word, times in counts}
    columns = {m: [share.get((w, m), 0.0) for w in works] for m in top}
    columns = {m: c for m, c in columns.items() if len(set(c)) > 1}
    z = {w: [(c[i] - fmean(c)) / pstdev(c) for c in columns.values()] for i, w in enumerate(works)}
    found = []
    for work in works if columns else []:
        distances = []
        for author in {a for a in written.values() if a is not None}:
            others = [z[w] for w in works if written.get(w) == author and w != work]
            if others:
                distances.append((fmean(abs(a - fmean(b)) for a, b in zip(z[work], zip(*others))), author))
        if distances:
            near = [(a, d) for d, a in distances if d <= min(distances)[0] + 1e-9]
            found.append((work, written.get(work), *min(near)))
    return found


@pytest.mark.parametrize("block", [2048, 3])
def test_attribution_equals_plain_python(spark, monkeypatch, block):
    monkeypatch.setattr(style, "BLOCK", block)
    rng = random.Random(6)
    habits = {a: [rng.random() for _ in range(12)] for a in range(1, 8)}
    written = {w: rng.choice([*habits, *habits, None]) for w in range(40)}
    counts = []
    for work in range(40):
        weights = habits[written[work] or 1]
        counts += [(work, f"w{i}", c) for i, c in Counter(rng.choices(range(12), weights, k=300)).items()] + [(work, "even", 100)]
    counts += [(50, "w1", 3), (51, "w1", 3), (52, "other", 4)]
    written |= {50: 90, 51: 91, 98: 5}  # two authors with equal profiles, and a work without words
    table = spark.createDataFrame(counts, "work_id long, word string, n long")
    works = spark.createDataFrame(list(written.items()), "work_id long, author_id long")
    for k in (2, 8, 150):
        got = sorted(tuple(r) for r in authors.attribution(table, works, k).collect())
        want = plain(counts, written, k)
        assert [r[:3] for r in got] == [r[:3] for r in want]
        assert [r[3] for r in got] == pytest.approx([r[3] for r in want])


def test_nothing_to_compare(spark):
    same = spark.createDataFrame([(1, "a", 2), (2, "a", 5)], "work_id long, word string, n long")
    works = spark.createDataFrame([(1, 1), (2, 1)], "work_id long, author_id long")
    assert authors.attribution(same, works).count() == 0
    assert authors.attribution(same.limit(0), works).count() == 0
    two = spark.createDataFrame([(1, "a", 2), (2, "b", 5)], "work_id long, word string, n long")
    assert authors.attribution(two, works.limit(0)).count() == 0
    assert [r["nearest_author_id"] for r in authors.attribution(two, works.limit(1)).collect()] == [1]
