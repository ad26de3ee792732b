"""Token files: an exact round trip, and ids equal to the tokenizer's own. All texts are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from corpuslab.llm import token_files, tokens

DEFINITION = tokens.tokenizer_file("word_bpe_49k.json")


TOKENIZER = tokens._tokenizer(DEFINITION)


def _ids(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("top", [1, 200, 70_000, 20_000_000, 2**32])
def test_numbers_survive_packing(top):
    for n in (0, 1, 3, 4, 1001):
        numbers = np.random.default_rng(n).integers(0, top, n, np.uint32)
        assert (token_files.unpacked(*token_files.packed(numbers), n) == numbers).all()


def test_ids_equal_the_library():
    rng, to_ids = random.Random(2), token_files.WordIds(DEFINITION)
    latin = [chr(c) for c in range(256)]
    pieces = ["'s", "'LL ", "don't", "<|endoftext|>", "<|ENDoftext|>", "ß", "İx", "K", "é", " ́", " ", "日本語", "١٢", "\x1c", "…", "ﬁ", "Σς", "\U0001f600"]
    words = ["The", "quick", "isthlywhin", "1999", "²x", "naïve", "ÀÉÎ"]
    texts = ["a" + c + "B" + c + c + " 1" for c in latin] + ["".join(rng.choices(latin, k=40)) for _ in range(500)]
    texts += ["".join(rng.choices(pieces + words + [" ", " ", "\n"], k=12)) for _ in range(1500)]
    for part in (texts, *([t] for t in texts[:400]), [None, "", " \n"], []):
        ids, bounds = to_ids(pa.array(part, pa.string()), 7)
        assert len(bounds) == len(part) + 1
        for text, own in zip(part, np.split(ids, bounds[1:-1])):
            assert own.tolist() == [*_ids(text), 7], repr(text)


def test_files_hold_every_document_in_order(spark, out_dir):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["alpha", "Beta,", "gamma", "日本", "x1"], k=rng.choice([0, 1, 30, 500]))) for _ in range(400)]
    rows = [(i * 7 % 400, t) for i, t in enumerate(texts)] + [(None, "no key"), (5, "same key"), (5, "same key"), (401, None), (402, "ü" * 300_000), (403, "a b " * 600_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as key", "2 as ids", "3 as tie", "4 as file")
    token_files.write_token_files(docs.repartition(5), DEFINITION, f"{out_dir}/files", end_id=2)
    got = sorted(token_files.read_token_files(spark, f"{out_dir}/files").collect(), key=lambda r: r["start"])
    start = 0
    for r in got:
        assert (r["start"], 4 * r["n_tokens"]) == (start, len(r["ids"]))
        start += r["n_tokens"]
    stored = [(r["key"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in got]
    assert [k for k, _ in stored] == sorted((k for k, _ in rows), key=lambda k: -1 if k is None else k)
    assert sorted(stored, key=repr) == sorted(((k, (*_ids(t), 2)) for k, t in rows), key=repr)


def test_an_empty_table(spark, out_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, DEFINITION, f"{out_dir}/files", end_id=2)
    assert token_files.read_token_files(spark, f"{out_dir}/files").count() == 0
