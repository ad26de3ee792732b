"""Results against brute force, exact round trips and held-out accuracy. All texts are made up for the tests."""

import collections
import math
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpuslab.llm import decontamination, labelled, near_vectors, packing, pii, quality, shingle_join, suffix_tree, tokens, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts(seed: int, n: int, words: int = 60) -> list[str]:
    """Texts of varied lengths, with copies in which some words are changed, dropped or added."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(400)]
    out = []
    for _ in range(n):
        if out and rng.random() < 0.6:
            text = rng.choice(out).split()
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                at = rng.randrange(len(text) + 1)
                text[at : at + rng.randint(0, 1)] = rng.choices(vocabulary, k=rng.randint(0, 2))
        else:
            text = rng.choices(vocabulary, k=rng.choice([1, 3, 5, 8, 12, 20, words, 3 * words]))
        out.append(" ".join(text) or "a")
    return out


def _components(n: int, links: list[tuple[int, int]]) -> list[int]:
    group = list(range(n))
    for _ in range(n):
        before = list(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            return group
    return group


@pytest.mark.parametrize("seed", [1, 2])
def test_near_copies_match_all_pairs(spark, seed):
    texts = _texts(seed, 400)
    sets = []
    for t in texts:
        w = WORD.findall(t)
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))})
    links = [(i, j) for i in range(len(sets)) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    want = [(i, len(s), c) for i, (s, c) in enumerate(zip(sets, _components(len(sets), links)))]
    got = shingle_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert sorted(tuple(r) for r in got.collect()) == want


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((60, 16))
    x = np.float32(np.concatenate([centres + rng.standard_normal(centres.shape) * s for s in (0, 0.05, 0.1, 0.2, 0.3)] + [centres[:1].repeat(40, 0)]))
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    group = _components(len(x), list(zip(*map(np.ndarray.tolist, np.nonzero(near)))))
    got = near_vectors.near_duplicates(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>"))
    assert sorted(tuple(r)[:3] for r in got.collect()) == [(i, int(near[i].sum()), group[i]) for i in range(len(x))]


def test_pairs_beside_a_dense_group(spark):
    """Far more vectors than an audit samples: one large group of different vectors, and pairs that are near only each other."""
    rng = np.random.default_rng(5)
    dense = rng.standard_normal(24) + rng.standard_normal((3000, 24)) * 0.1
    ones = rng.standard_normal((6000, 24))
    others = ones + rng.standard_normal(ones.shape) * 0.28
    x = np.float32(np.concatenate([dense, ones, others]))
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    links = np.concatenate([(unit[i : i + 1000] @ unit.T >= 0.95).sum(1) - 1 for i in range(0, len(x), 1000)])
    got = near_vectors.near_duplicates(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>"))
    counted = np.array([r["n_links"] for r in got.orderBy("vec_id").collect()])
    assert (counted <= links).all() and (links[3000:] > 0).sum() > 3000
    for part in (slice(3000), slice(3000, None)):
        assert counted[part].sum() >= 0.99 * links[part].sum()


def test_one_key_for_different_vectors(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 1.0 + 1e-12]), (None, [-1.0, 0.0]), (3, [-1.0, 1e-9]), (4, [1e-200, -1e-200])]
    got = near_vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((tuple(r) for r in got), key=repr) == sorted([(1, 0, 1, True), (1, 1, 1, True), (2, 1, 1, False), (None, 1, 3, None), (3, 1, 3, True), (4, 0, 4, True)], key=repr)


def test_packed_ids_are_the_documents_ids(spark):
    from tokenizers import Tokenizer

    texts = [*_texts(4, 60, 300), "", "two  spaces \n\n and it's <|endoftext|> é"]
    definition = tokens.tokenizer_file("byte_bpe_50k.json")
    whole, limits = Tokenizer.from_str(definition), packing.Limits(open_bins=4)
    rows = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), definition, limits=limits).collect()
    docs, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        docs[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, t in enumerate(texts):
        assert [x for _, part in sorted(docs[i]) for x in part] == [*whole.encode(t, add_special_tokens=False).ids, 0]
    for pieces in sequences.values():
        size = sum(n for _, n in pieces)
        assert size <= 1024 and not size & (size - 1) and len(pieces) <= limits.segments
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(pieces), sorted(pieces)[1:]))


def test_token_counts_match_the_tokenizer(spark):
    from tokenizers import Tokenizer

    texts = [*_texts(5, 50), "It's 10 o'clock!\u00a0<|endoftext|>x\x1cy", " \t", "É e\u0301 ﬁ"]
    definition = tokens.tokenizer_file("word_bpe_49k.json")
    got = tokens.token_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), definition, limit=30).orderBy("doc_id").collect()
    want = [len(e) for e in Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)]
    assert [(r.n_bytes, r.n_tokens, r.over_limit) for r in got] == [(len(t.encode()), n, n > 30) for t, n in zip(texts, want)]


def test_word_scores_match_counts(spark):
    texts = [*_texts(6, 120), "", " \n", "new"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    count = collections.Counter(w for i, t in enumerate(texts) if i % 4 for w in [*WORD.findall(t), "\n"])
    total = sum(count.values())
    rows = suffix_tree.text_scores(docs, F.col("key") % 4 != 0).collect()
    for r in rows:
        own = [*WORD.findall(texts[r.doc_id]), "\n"]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in count for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in own), rel_tol=1e-9)
    assert all(r.score < 0 for r in rows)


def test_suffix_tree_is_a_distribution():
    text = np.frombuffer(b" ".join(t.encode() for t in _texts(7, 40)), np.uint8)
    codes = np.sort(suffix_tree._places(*suffix_tree.rendered(text, np.array([0, len(text)])))[0])
    grams = []
    for depth in range(suffix_tree.DEPTH + 1):
        grams.append(np.unique(codes & np.uint64((1 << 8 * (depth + 1)) - 1), return_counts=True))
    tree = suffix_tree.SuffixTree.grown(grams)
    for context in (0, int(codes[5]) >> 8, int(codes[-9]) >> 8):
        assert math.isclose((10 ** tree.log_p(np.arange(256, dtype=np.uint64) | np.uint64(context << 8))).sum(), 1, rel_tol=1e-9)


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_automaton_accepts_what_is_near():
    terms, rng = ("scum", "clown", "worthless"), random.Random(8)
    words = {t[:a] + "".join(rng.choices("clownsx", k=rng.randint(0, 2))) + t[a + rng.randint(0, 2) :] for t in terms for a in range(len(t)) for _ in range(12)}
    words = sorted(w for w in words if w)
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    starts, ends, *_ = toxicity.Automaton(terms).find(data, np.array([0, len(data)]))
    found = {data[a:b].tobytes().decode() for a, b in zip(starts, ends)}
    assert found == {w for w in words if any(_distance(w, t) <= toxicity.edits(t) for t in terms)}


def test_quotation_is_not_abuse():
    texts = ["You are an idiot and a moronn.", 'He read the word "idiot" aloud.']
    data, bounds = np.frombuffer("".join(texts).encode(), np.uint8), np.cumsum([0, *map(len, texts)])
    x = toxicity.measure(data, bounds)
    assert x[:, [0, 2, 4]].tolist() == [[1, 1, 0], [0, 0, 1]]


def test_weights_settle_when_few_texts_have_a_term():
    """One text in ten has label 1 and a term, in more and more texts: whole Newton steps run away here."""
    for n in (1000, 2000, 14_000):
        y = (np.arange(n) < n // 10).astype(float)
        scores = toxicity.Logistic(np.column_stack([y, np.log(2) * y]), y)(np.array([[1, np.log(2)], [0, 0]]))
        assert scores[0] > 0.9 and scores[1] < 0.01


def test_personal_data():
    text = "Mail a.b@c-d.org, 300.1.1.1 or 10.0.0.1; card 4111 1111 1111 1111, not 4111 1111 1111 1112; +49 (30) 1234567. IBAN GB82 WEST 1234 5698 7654 32. Call 030 123 4567"
    assert [(k, text[a:b]) for a, k, b in pii.find_spans(text)] == [
        ("email", "a.b@c-d.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234567"), ("iban", "GB82 WEST 1234 5698 7654 32"), ("local_phone", "030 123 4567"),
    ]


def _plain_spans(text: str) -> list[tuple[int, int, int]]:
    """The four kinds that need no context, each by one plain pattern."""
    plain = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    found = []
    for kind, pattern in enumerate(plain):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            double = [int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))]
            if [True, kind == 1 and all(int(p) <= 255 for p in m[0].split(".")), 12 <= len(digits) <= 19 and sum(double) % 10 == 0, 9 <= len(digits) <= 15][kind]:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_spans_on_random_text(spark):
    """Made-up strings of the signs that such spans consist of."""
    rng = random.Random(12)
    pieces = ["a", "b-c", "@", "@", ".", ".", "x.y", "_", "1", "25", "4111 1111 1111 1111", "10.0.0.1", "0000", "+", "+4", "(", ") ", " ", "-", "é", "😀", "\n"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 40))) for _ in range(20_000)]
    want = [[(pii.KINDS[k], a, b) for a, k, b in _plain_spans(t)] for t in texts]
    assert sum(map(len, want)) > 10_000
    assert [[(k, a, b) for a, k, b in pii.find_spans(t) if k in pii.KINDS[:4]] for t in texts] == want
    docs = spark.createDataFrame(list(enumerate(texts[:500])), "doc_id long, text string")
    rows = pii.personal_data(docs).select("doc_id", pii.spans_text(F.filter("spans", lambda s: s["kind"].isin(*pii.KINDS[:4]))).alias("spans")).collect()
    assert {r.doc_id: r.spans for r in rows} == {i: ",".join(f"{k}:{a}:{b}" for k, a, b in want[i]) for i in range(500)}


@pytest.mark.parametrize("unit", ["a", "1", "1.", "A1", "@a.b ", "@a", "+1(", "1 ", "030 123 4567 tel ", "GB82 ", "a@b.c "])
def test_long_runs_take_little_time(unit):
    text = "x@y " + unit * (1_000_000 // len(unit))
    start = time.process_time()
    pii.find_spans(text)
    assert time.process_time() - start < 10


def test_account_numbers_before_other_capitals():
    """The numbers are published examples, not accounts of anyone."""
    spanish, british = "ES91 2100 0418 4502 0005 1332", "GB82 WEST 1234 5698 7654 32"
    for text in (f"{spanish} BIC X", f"{spanish} CODE AB", f"{spanish.replace(' ', '')} BIC", f"REF AB12 {spanish} {british} UK"):
        want = [n for n in (spanish, spanish.replace(" ", ""), british) if n in text]
        assert [text[a:b] for a, k, b in pii.find_spans(text) if k == "iban"] == want


def test_benchmark_passages(spark):
    item, other, text = (" ".join(_texts(s, 1, 60) * 3 + _texts(s + 50, 12)) for s in (9, 10, 11))
    edited = item[20:50] + "#" + item[51:90] + item[92:200]
    docs = [(1, text), (2, text + item + text), (3, f"é {text} {edited.upper()}"), (4, item[:30] + text)]
    found = decontamination.benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(7, item), (8, other)], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(2, 7), (3, 7)]
    assert all(dict(docs)[r.doc_id][r.start : r.end].lower()[20:60] in item for r in found if not r.edits)


@pytest.mark.parametrize("operator, label, of, held, least", [(toxicity, "toxic", 4, 2, 0.75), (quality, "quality", 5, 0, 0.95)])
def test_held_out_labels(spark, data_dir, operator, label, of, held, least):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    fold = labelled.fold("doc_id", of)
    model = operator.learn(docs, labels, fold != held)
    scored = (toxicity.toxicity if operator is toxicity else quality.quality)(docs, model).join(labels, "doc_id").filter(fold == held)
    ones, zeros = ([r["score"] for r in scored.filter(F.col(label) == y).collect()] for y in (1, 0))
    assert np.mean([(a > b) + (a == b) / 2 for a in ones for b in zeros]) >= least
