"""Topic invariants, sketch guarantees, and stream restarts.

Documents, words and line rows here are made up for the tests.
"""

import datetime as dt
import math
import random
from collections import Counter

import pytest

from corpuslab.operators import sketches
from corpuslab.sources.tables import BOOK_LINES

T0 = dt.datetime(2026, 1, 1)


def test_heavy_hitters_bounds(spark):
    rnd = random.Random(5)
    words = ["hot"] * 3000 + [f"w{rnd.randint(0, 5000)}" for _ in range(20000)] + ["warm"] * 60
    rnd.shuffle(words)
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(7)
    exact = Counter(words)
    n_total = len(words)
    phi, eps = 0.002, 0.001
    got = {r["word"]: r["n_est"] for r in sketches.heavy_hitters(df, phi, eps).collect()}
    for w, n in exact.items():
        if n >= phi * n_total:
            assert w in got
    for w, est in got.items():
        assert exact[w] >= (phi - eps) * n_total
        assert exact[w] <= est <= exact[w] + eps * n_total


def test_heavy_hitters_of_few_rows_in_many_partitions(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "word string")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        assert sorted(tuple(r) for r in sketches.heavy_hitters(df, 0.5, 0.1).collect()) == [("a", 2)]
        assert sketches.heavy_hitters(df.limit(0)).count() == 0
    finally:
        spark.conf.unset(setting)


def test_approx_distinct_and_quantiles(spark):
    df = spark.createDataFrame([(i % 3, f"w{i % 997}", i / 1000.0) for i in range(6000)], "g long, word string, v double")
    est = {r["g"]: r["estimate"] for r in sketches.approx_distinct(df, "word", "g").collect()}
    assert abs(est[None] - 997) / 997 < 0.05
    q = sketches.approx_quantiles(df, "v", "g").collect()
    for r in q:
        vals = sorted(x / 1000.0 for x in range(6000) if x % 3 == r["g"])
        target = math.ceil(0.5 * len(vals))
        rank = vals.index(r["q50"]) + 1
        assert abs(rank - target) <= 0.01 * len(vals)


def _line_rows():
    rows = []
    for work in (1, 2):
        rows.append((work, 0, "licence header", T0))
        rows.append((work, 1, f"*** START OF THE ARCHIVE EDITION OF W{work} ***", T0))
        for i in range(2, 12):
            rows.append((work, i, f"alpha beta w{work}x{i} gamma the", T0))
        rows.append((work, 12, f"*** END OF THE ARCHIVE EDITION OF W{work} ***", T0))
    rows.append((1, 5, "revised delta delta", T0 + dt.timedelta(days=2)))
    rows.append((2, 3, "alpha beta w2x3 gamma the", T0))  # exact repeat
    rows.append((3, 0, "no markers epsilon", T0))
    return rows


def test_line_stream_equals_batch_counts_after_restart(spark, out_dir):
    from corpuslab.sources.books import read_text_corpus
    from corpuslab.operators.frequency import term_counts
    from corpuslab.operators.tokens import remove_stop_words, tokenize_words
    from corpuslab.sources import store
    from corpuslab.streaming import lines as L

    rows = _line_rows()
    random.Random(9).shuffle(rows)
    landing = f"{out_dir}/landing"
    stop = spark.createDataFrame([("the",)], "word string")
    for i in range(0, len(rows), 7):
        spark.createDataFrame(rows[i : i + 7], BOOK_LINES).coalesce(1).write.mode("append").parquet(landing)
        if i == 14:
            # Stop after the first few files, then resume from the checkpoint.
            L.start_line_stream(L.line_stream(spark, landing), f"{out_dir}/state", stop, signatures=True).awaitTermination()
    L.start_line_stream(L.line_stream(spark, landing, 1), f"{out_dir}/state", stop, signatures=True).awaitTermination()
    L.start_line_stream(L.line_stream(spark, landing), f"{out_dir}/state", stop, signatures=True).awaitTermination()
    got = sorted(tuple(r) for r in store.read_buckets(spark, f"{out_dir}/state/counts", L.COUNTS_SCHEMA).collect())
    batch = spark.createDataFrame(rows, BOOK_LINES)
    want_df = term_counts(remove_stop_words(tokenize_words(read_text_corpus(batch), keys=["work_id", "line_no"]), stop), "work_id")
    want = sorted(tuple(r) for r in want_df.select("work_id", "word", "n").collect())
    assert got == want
    assert ("delta" in {w for _, w, _ in got})


def test_subtitle_stream_restart(spark, out_dir):
    from corpuslab.sources import subtitles
    from corpuslab.streaming import files as S
    from corpuslab.sources.tables import LANDED_FILES

    def srt(n):
        return f"1\n00:00:0{n},000 --> 00:00:0{n},500\nline {n}\n".encode()

    listing = [
        (f"/landing/series/S%20One/Season%20{s}/S%20One%20S0{s}E0{e}.srt", T0, 10, bytearray(srt(e)))
        for s in (1, 2)
        for e in (1, 2, 3)
    ]
    landing = f"{out_dir}/landing"
    for i, row in enumerate(listing):
        spark.createDataFrame([row], LANDED_FILES).write.mode("append").parquet(landing)
        if i in (1, 4):
            S.start_subtitle_ingest(S.landed_files(spark, landing, 1), out_dir + "/cues", out_dir + "/ck").awaitTermination()
    S.start_subtitle_ingest(S.landed_files(spark, landing), out_dir + "/cues", out_dir + "/ck").awaitTermination()
    got = sorted(tuple(r) for r in S.read_appended(spark, out_dir + "/cues/cues", S.CUE_SCHEMA).select(*subtitles.CUE_COLUMNS).collect())
    want = sorted(tuple(r) for r in subtitles.read_subtitle_cues(spark.createDataFrame(listing, LANDED_FILES)).collect())
    assert got == want and len(got) == 6


def test_lines_in_batches_equal_one_merge(spark, out_dir):
    from corpuslab.sources import store
    from corpuslab.sources.books import latest_lines
    from corpuslab.streaming import lines as L

    rnd = random.Random(21)
    rows = []
    for _ in range(300):
        key = (rnd.randint(1, 4), rnd.randint(0, 30))
        when = T0 + dt.timedelta(hours=rnd.randint(0, 5))
        text = rnd.choice([None, "", "a", "b", "b\r", "c c"])
        rows.append((*key, text, when))
    rows += rows[:20]  # exact repeats
    rnd.shuffle(rows)
    stop = spark.createDataFrame([("the",)], "word string")
    for i in range(0, len(rows), 80):
        L.apply_line_batch(spark.createDataFrame(rows[i : i + 80], BOOK_LINES), i // 80, out_dir, stop)
    got = sorted(tuple(r) for r in store.read_buckets(spark, f"{out_dir}/lines", BOOK_LINES).collect())
    want_df = latest_lines(spark.createDataFrame(rows, BOOK_LINES)).select(*BOOK_LINES.fieldNames())
    want = sorted(tuple(r) for r in want_df.collect())
    assert got == want


def test_line_batch_writes_only_its_works_buckets(spark, out_dir):
    import os

    from corpuslab.streaming import lines as L

    def files():
        return {os.path.join(d, f) for d, _, fs in os.walk(out_dir) for f in fs if "bucket=" in d and f.endswith(".parquet")}

    stop = spark.createDataFrame([("the",)], "word string")
    first = spark.createDataFrame([(w, 1, "red fox", T0) for w in range(8)], BOOK_LINES)
    second = spark.createDataFrame([(3, 2, "blue owl", T0)], BOOK_LINES)
    L.apply_line_batch(first, 0, out_dir, stop)
    before = files()
    L.apply_line_batch(second, 1, out_dir, stop)
    after = files()
    assert before <= after and len({os.path.dirname(f) for f in after - before}) == 2  # one bucket of lines, one of counts
    L.apply_line_batch(second, 1, out_dir, stop)
    assert files() == after


def test_a_batch_of_lines_is_not_stored_before_it_is_merged(spark, out_dir, monkeypatch):
    from corpuslab.streaming import lines as L

    stored, keep = [], L.cut_lineage
    monkeypatch.setattr(L, "cut_lineage", lambda df: stored.append(df.columns) or keep(df))
    stop = spark.createDataFrame([("the",)], "word string")
    L.apply_line_batch(spark.createDataFrame([(1, 1, "red fox", T0), (2, 1, "the owl", T0)], BOOK_LINES), 0, out_dir, stop)
    assert not any("text" in columns for columns in stored)
