"""The fast forms of the word and marker rules against plain ones. Texts are made up for the tests."""

import random

from pyspark.sql import functions as F

from corpuslab.functions.text import TOKEN_PATTERN, TOKEN_PATTERN_RE2
from corpuslab.sources import books


def test_words_equal_the_rule_taken_letter_by_letter(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice("abÉß\u0301\u0308é'’.,;_ -12٣中\r\t") for _ in range(rng.randint(0, 25))) for _ in range(4000)]
    df = spark.createDataFrame([(x,) for x in texts], "text string")
    fast, plain = (F.regexp_extract_all("text", F.lit(p), 0) for p in (TOKEN_PATTERN, TOKEN_PATTERN_RE2))
    assert df.where(fast != plain).count() == 0 and df.where(F.size(plain) > 2).count() > 1000


def test_marker_lines(spark):
    marker = books.START_MARKER
    texts = [marker, marker.lower() + " x", "  " + marker, marker[:-1], "x" + marker, "", None, marker + "\r", "*** START  OF"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = {r["i"] for r in df.where(books._starts_with_marker(F.col("text"), marker)).collect()}
    assert found == {0, 1, 2, 7}
