"""Word-document network and series affinity against brute-force versions."""

import random
from collections import Counter

from corpuslab.plans import documents

STOP = {"the", "and", "of"}


def brute_network(paragraphs, min_n):
    """Main component (largest, ties to the smallest label) of the paragraph bigram graph."""
    counts = Counter()
    for doc, _, text in paragraphs:
        words = (text or "").lower().split()
        words = [w.strip(".,!?") for w in words]
        words = [w for w in words if w]
        for a, b in zip(words, words[1:]):
            if a not in STOP and b not in STOP:
                counts[(doc, a, b)] += 1
    edges = [(d, a, b, n) for (d, a, b), n in counts.items() if n > min_n]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for _, a, b, _ in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), set()).add(v)
    if not groups:
        return set()
    best = min(groups.items(), key=lambda kv: (-len(kv[1]), kv[0]))
    label, members = best
    return {(d, a, b, n, label) for d, a, b, n in edges if a in members}


def lexicon(spark):
    return spark.createDataFrame([(w,) for w in sorted(STOP)], "word string")


def test_paragraph_network_matches_brute_force(spark):
    rnd = random.Random(11)
    vocab = ["red", "blue", "green", "owl", "fox", "the", "and", "of", "sun", "moon"]
    paragraphs = []
    for doc in ["Book A", "Book B", "Book C"]:
        for para_no in range(40):
            words = [rnd.choice(vocab) for _ in range(rnd.randint(0, 12))]
            paragraphs.append((doc, para_no, " ".join(words)))
    # Odd rows: null, empty, punctuation only, and a repeated word (a self-loop edge).
    paragraphs += [("Book A", 100, None), ("Book A", 101, ""), ("Book B", 102, "... !!")]
    paragraphs += [("Book C", 200 + i, "echo echo") for i in range(6)]
    df = spark.createDataFrame(paragraphs, "doc string, para_no long, text string")
    for min_n in (1, 2, 4):
        got = {
            (r["doc"], r["src"], r["dst"], r["n"], r["component"])
            for r in documents.paragraph_network(df, lexicon(spark), min_n).collect()
        }
        assert got == brute_network(paragraphs, min_n), min_n


def test_paragraph_network_empty_graph(spark):
    df = spark.createDataFrame([("Book A", 1, "one two three")], "doc string, para_no long, text string")
    assert documents.paragraph_network(df, lexicon(spark), 4).count() == 0


def test_document_series_affinity_matches_brute_force(spark):
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    doc_counts = [
        (doc, w, rnd.randint(1, 40)) for doc in ["A", "B", "C"] for w in rnd.sample(words, 35)
    ]
    series_counts = [(s, w, rnd.randint(1, 30)) for s in ["S1", "S2"] for w in rnd.sample(words, 40)]
    min_n, cap = 4, 60

    def dense(rows):
        levels = sorted({n for _, n in rows}, reverse=True)
        return {w: levels.index(n) + 1 for w, n in rows}

    series_rows = []
    expected = Counter()
    for s in ["S1", "S2"]:
        mine = [(w, n) for ss, w, n in series_counts if ss == s]
        total = sum(n for _, n in mine)
        ranks = dense(mine)
        series_rows += [(s, w, n / total, ranks[w]) for w, n in mine]
        for doc in ["A", "B", "C"]:
            kept = [(w, n) for d, w, n in doc_counts if d == doc and n > min_n]
            doc_ranks = dense(kept)
            for w, r in doc_ranks.items():
                if w in ranks and r * ranks[w] < cap:
                    expected[(s, doc)] += 1

    counts_df = spark.createDataFrame(doc_counts, "doc string, word string, n long")
    ranks_df = spark.createDataFrame(series_rows, "series string, word string, tf double, rank long")
    got = {
        (r["series"], r["doc"]): r["affinity"]
        for r in documents.document_series_affinity(counts_df, ranks_df, min_n, cap).collect()
    }
    assert got == dict(expected)
    assert all(v > 0 for v in got.values())
