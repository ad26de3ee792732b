"""The audit of filter orders against running the filters in every order."""

import random
import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from corpuslab.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _fails(text):
    words = WORD.findall(text)
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
    }


@pytest.fixture(scope="module")
def rows():
    """(id, text, part, good): texts near every limit, copies, null texts and parts. Made up for the test."""
    rng, out = random.Random(4), []
    for i in range(300):
        kinds = rng.choice([20, 33, 60])
        text = "".join(rng.choice(["W", "w"] if rng.random() < 0.4 else ["w"]) + str(rng.randrange(kinds)) + rng.choice([" ", "\n", "  "]) for _ in range(rng.choice([0, 3, 49, 50, 51, 60])))
        text += rng.choice(["", "", " #", "|", "é"])
        if out and rng.random() < 0.3:
            text = rng.choice(out)[1]
        out.append((i, rng.choice([text, text, text, None]) if rng.random() < 0.1 else text, rng.choice(["x", "y", None]), rng.choice([True, False, None])))
    return out


def test_failures_match_plain_rules(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string, good boolean")
    got = {r["doc_id"]: {f: r[f] for f in "ABCDE"} for r in filter_audit.text_failures(docs).collect()}
    for i, text, *_ in rows:
        copy = any((t or "") == (text or "") for _, t, *_ in rows[:i])
        assert got[i] == _fails(text or "") | {"E": copy}, text


@pytest.mark.parametrize("filters", ["ABCDE", "DAB"])
def test_every_order_matches_running_it(spark, rows, filters):
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string, good boolean")
    failures = filter_audit.text_failures(docs, keep=["part", "good"])
    failed = [(r["part"] or "", {f for f in filters if r[f]}, r["good"] is True) for r in failures.collect()]
    want = {}
    for part in {p for p, *_ in failed}:
        mine, total = [r for r in failed if r[0] == part], dict.fromkeys(filters, 0)
        for order in permutations(filters):
            kept = mine
            for step, f in enumerate(order, 1):
                out, kept = [r for r in kept if f in r[1]], [r for r in kept if f not in r[1]]
                total[f] += len(out)
                fail = [r for r in mine if f in r[1]]
                want[part, "".join(order), step] = [len(kept), len(out), len(fail) - len(out), sum(r[1] == {f} for r in fail), sum(r[2] for r in out)]
        for (p, order, step), counts in want.items():
            if p == part:
                counts.append(total[order[step - 1]])
    got = filter_audit.order_audit(failures, filters, part="part", losses={"good_lost": F.col("good")}).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in got} == want
    assert len(got) == len(want)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "b"), (1, "a"), (1, "a"), (2, "a"), (3, None), (4, ""), (5, "x" * 1_000_000)], "doc_id long, text string")
    docs = docs.selectExpr("*", "0 as A", "0 as _same", "0 as _first", "0 as part", "0 as documents", "0 as failed")
    got = filter_audit.text_failures(docs)
    assert sorted((r["doc_id"] or 0, r["E"]) for r in got.collect()) == [(0, False), (0, True), (1, False), (1, False), (2, True), (3, False), (4, True), (5, False)]
    assert filter_audit.text_failures(docs.limit(0)).count() == 0
    assert filter_audit.order_audit(docs.limit(0).selectExpr("part", "true as B"), "B", part="part", losses={}).count() == 0
