"""Periodic runs against a scan of every lag. All texts are made up for the tests."""

import hashlib
import random

import pytest

from corpuslab.llm import repetition


def _all_runs(words):
    """(start, length, period) of every run, by comparing the words at every distance."""
    out = []
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            length = j - i + period
            shorter = (r for r in range(1, period) if all(words[x] == words[x + r] for x in range(i, i + length - r)))
            if length >= max(24, 3 * period) and next(shorter, None) is None:
                out.append((i, length, period))
            i = j + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def _texts(seed, n):
    """Texts of few different words with many repeated stretches, some inside others."""
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        words = []
        while len(words) < rng.choice([0, 5, 40, 120, 260]):
            phrase = rng.choices("abcdefgh"[: rng.choice([1, 2, 3, 8])], k=rng.randint(1, 30))
            words += phrase * rng.choice([1, 1, 3, 5, 9])
            words = words[: len(words) - rng.randrange(len(phrase))]
        out.append(words * rng.choice([1, 1, 1, 4]))
    return out


def test_runs_and_collapsed_texts_match_a_scan_of_all_lags(spark):
    texts = _texts(5, 300)
    docs = spark.createDataFrame([(i, "\t ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in repetition.periodic_runs(docs).collect()}
    digests = {r["doc_id"]: r for r in repetition.run_digest(repetition.periodic_runs(docs)).collect()}
    n = 0
    for i, words in enumerate(texts):
        want = _all_runs(words)
        n += len(want)
        assert [tuple(r) for r in found[i]["runs"]] == want
        dropped = {x for start, length, period in want for x in range(start + period, start + length)}
        assert found[i]["collapsed"] == " ".join(w for x, w in enumerate(words) if x not in dropped)
        best = min(want, key=lambda r: (-r[1] / r[2], r[0], r[2])) if want else (None,) * 3
        assert tuple(digests[i][c] for c in ("start", "length", "period")) == best
        assert digests[i]["exponent_milli"] == (1000 * best[1] // best[2] if want else None)
        assert digests[i]["runs_sha256"] == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in want).encode()).hexdigest()
    assert n > 200


def test_odd_rows_and_names(spark):
    rows = [(1, None), (2, ""), (2, ""), (None, " \t\n"), (3, "a " * 23), (4, "a " * 24), (5, "A a " * 12), (6, "x" * 2_000_000), (7, "so on and " * 200_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as key", "2 as runs", "3 as collapsed", "4 as best")
    got = {(r["doc_id"], r["n_words"]): [tuple(x) for x in r["runs"]] for r in repetition.periodic_runs(docs).collect()}
    assert got == {(1, 0): [], (2, 0): [], (None, 0): [], (3, 23): [], (4, 24): [(0, 24, 1)], (5, 24): [(0, 24, 2)], (6, 1): [], (7, 600_000): [(0, 600_000, 3)]}
    assert repetition.periodic_runs(docs).count() == len(rows)
    assert repetition.periodic_runs(docs.limit(0)).count() == 0


@pytest.mark.parametrize("words", [["a"] * 300, list("abcd") * 90])
def test_splitting_keeps_every_run(words):
    import numpy as np

    numbers = np.unique([*words, *"xyz"], return_inverse=True)[1]
    kept = repetition.frequent_segments(numbers, np.arange(len(numbers)))
    assert kept.tolist() == list(range(len(words)))
