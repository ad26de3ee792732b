"""Every operator on empty tables, nulls, repeated rows and columns with the names that operators use inside."""

import pytest
from pyspark.sql import functions as F

from corpuslab.llm import decontamination, near_vectors, packing, pii, quality, shingle_join, suffix_tree, tokens, toxicity, urls

ROWS = [(1, "Some words that make one short text"), (1, "Some words that make one short text"), (2, None), (3, ""), (None, "a\x00b \t\n"), (4, "x" * 1_500_000 + " y"), (5, "ü " * 700_000)]
WORDS, BYTES = "word_bpe_49k.json", "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def docs(spark):
    rows = spark.createDataFrame(ROWS, "doc_id long, text string")
    return rows.select("*", *(F.lit("own").alias(c) for c in ("key", "name", "n", "part", "label", "score", "item", "component_id", "value")))


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (2, None, None), (3, 0, 1), (None, 1, 1), (5, 1, 0)], "doc_id long, quality int, toxic int")


def _operators(labels):
    everything = F.lit(True)
    items = labels.sparkSession.createDataFrame([(1, None), (2, ""), (3, "short")], "item_id long, text string")
    return {
        "near copies": shingle_join.near_duplicates,
        "packing": lambda d: packing.pack_documents(d, tokens.tokenizer_file(BYTES)).filter("start = 0"),
        "likelihood": lambda d: suffix_tree.text_scores(d, everything),
        "toxicity": lambda d: toxicity.toxicity(d, toxicity.learn(d, labels, everything)),
        "quality": lambda d: quality.quality(d, quality.learn(d, labels, everything)),
        "personal data": pii.personal_data,
        "redaction": pii.redact,
        "token counts": lambda d: tokens.token_counts(d, tokens.tokenizer_file(WORDS)),
        "decontamination": lambda d: decontamination.without_benchmark(d, items),
    }


@pytest.mark.parametrize("name", ["near copies", "packing", "likelihood", "toxicity", "quality", "personal data", "redaction", "token counts", "decontamination"])
def test_one_row_for_each_document_and_none_for_none(docs, labels, name):
    apply = _operators(labels)[name]
    keys = sorted((r["doc_id"] for r in apply(docs).select("doc_id").collect()), key=repr)
    assert keys == sorted((k for k, _ in ROWS), key=repr)
    assert apply(docs.limit(0)).count() == 0


def test_benchmark_search_finds_nothing_in_empty_tables(spark, docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.benchmark_passages(docs, none).count() == 0


def test_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, None), (4, []), (5, [0.0, 0.0]), (6, [float("nan"), 1.0]), (7, [None, 1.0]), (8, [0.0, 1.0]), (1, [1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = sorted(tuple(r) for r in near_vectors.near_duplicates(table).collect())
    assert got == sorted([(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), *((i, 0, i, True) for i in range(3, 9))])
    assert near_vectors.near_duplicates(table.limit(0)).count() == 0


def test_urls(spark):
    given = ["http://A.Example.NET/en/x?y", "https://example.net", "http://net/", "x://b.org/fr/#a", None, "no scheme", "://example.com/de/1", "a://b://c/d"]
    pages = spark.createDataFrame(list(enumerate(given)), "page_id long, url string")
    model = urls.learn(urls.labelled_urls(spark))
    got = [tuple(r)[1:5] for r in urls.filter_urls(pages, model).orderBy("page_id").collect()]
    assert got[:4] == [("a.example.net", "/en/x", "example.net/en/", "allow"), ("example.net", "", None, got[1][3]), ("net", "/", "net/", "block"), ("b.org", "/fr/", "org/fr/", "allow")]
    assert [g[:3] for g in got[4:]] == [("", "", None), ("", "", None), ("example.com", "/de/1", "example.com/de/"), ("b:", "//c/d", None)]
