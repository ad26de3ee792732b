"""What makes a work's wording its own, and fixed expressions of the whole corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslab.operators.frequency import document_totals, tf_idf
from corpuslab.operators.ordering import sequence_number
from corpuslab.operators.tokens import remove_stop_words
from corpuslab.plans import books, corpus
from corpuslab.session import cut_lineage


def recognise(counts: DataFrame, k: int = 3) -> DataFrame:
    """``work_id, words, found_id, recognised``: can a work be told by its ``k`` signature words?

    ``counts`` has ``work_id, odd, word, n``. The words are chosen from a
    work's odd lines, by tf-idf above 0, equal scores by code point order. The
    work whose even lines use them most, as a share of its words there, is the
    one found; of equal shares the smallest id. One row for each work with
    words on odd lines.
    """
    scored = tf_idf(counts.where("odd").select("work_id", "word", "n"), "work_id")
    # Scores that differ by rounding alone are equal.
    order = Window.partitionBy("work_id").orderBy(F.round("tf_idf", 12).desc(), "word")
    best = cut_lineage(scored.where("tf_idf > 0").withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).select("work_id", "word", "place"))
    even = counts.where("not odd").select(F.col("work_id").alias("other"), "word", "n")
    used = best.join(even, "word").groupBy("work_id", "other").agg(F.sum("n").alias("n"))
    shares = used.join(document_totals(even, "other"), "other").select("work_id", F.struct((-F.col("n") / F.col("total")).alias("share"), "other").alias("match"))
    found = shares.groupBy("work_id").agg(F.min("match")["other"].alias("found_id"))
    words = best.groupBy("work_id").agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "word"))), lambda w: w["word"]).alias("words"))
    return (
        counts.where("odd").select("work_id").distinct().join(words, "work_id", "left").join(found, "work_id", "left")
        .select("work_id", F.coalesce("words", F.array().cast("array<string>")).alias("words"), "found_id", F.coalesce(F.col("found_id") == F.col("work_id"), F.lit(False)).alias("recognised"))
    )


def signature_recognition(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """``work_id, words, found_id, recognised``: whether each work is recognised by its first signature words."""
    return recognise(corpus.counts_by_line_parity(spark, tables_dir), k)


def richness(tokens: DataFrame, size: int = 500) -> DataFrame:
    """``work_id, tokens, windows, richness``: mean share of different words among ``size`` words in a row.

    ``tokens`` has ``work_id, line_no, pos, word``. Every run of ``size`` words
    of a work is a window. A word counts once in each window, at its first
    place there, so a token adds as many windows as hold it but not the word's
    previous place. That needs no window to be built. Works shorter than
    ``size`` have no windows and a null richness.
    """
    numbered = sequence_number(tokens.select("work_id", "line_no", "pos", "word"), ["work_id", "line_no", "pos"]).select("work_id", "word", "seq")
    works = numbered.groupBy("work_id").agg(F.min("seq").alias("first"), F.count("*").alias("tokens"))
    last = F.lag("seq").over(Window.partitionBy("work_id", "word").orderBy("seq"))
    placed = numbered.withColumn("last", last).join(works, "work_id")
    place, before = F.col("seq") - F.col("first"), F.coalesce(F.col("last") - F.col("first"), F.lit(-1))
    fresh = F.greatest(F.lit(0), F.least(place, F.col("tokens") - size) - F.greatest(before, place - size))
    windows = F.greatest(F.lit(0), F.col("tokens") - size + 1)
    return placed.groupBy("work_id", "tokens").agg(F.sum(fresh).alias("fresh")).select(
        "work_id", "tokens", windows.cast("long").alias("windows"), F.when(windows > 0, F.col("fresh") / windows / size).alias("richness")
    )


def vocabulary_richness(spark: SparkSession, tables_dir: str, size: int = 500) -> DataFrame:
    """``work_id, title, tokens, windows, richness``: how varied each work's vocabulary is, whatever its length."""
    titles = corpus.works(spark, tables_dir).select("work_id", "title")
    found = richness(corpus.kept_tokens(spark, tables_dir), size)
    return found.join(titles, "work_id", "left").select("work_id", "title", "tokens", "windows", "richness")


def fixed_expressions(pairs: DataFrame, lexicon: DataFrame, min_n: int = 4, min_score: float = 10.83) -> DataFrame:
    """``word1, word2, n, works, score``: neighbours that meet far more often than their frequencies explain.

    ``pairs`` has ``work_id, word1, word2``, stop words included. The score is
    the log-likelihood ratio of the pair's two-by-two table. Kept are pairs
    with more than ``min_n`` occurrences, more than expected, a score above
    ``min_score`` and no stop word.
    """
    # Dealt by pair, so that the counts by work and those of all works share one shuffle.
    by_work = pairs.repartition("word1", "word2").groupBy("work_id", "word1", "word2").agg(F.count("*").alias("n"))
    # Stored without the works, of which a large corpus has many for each pair.
    counts = cut_lineage(by_work.groupBy("word1", "word2").agg(F.sum("n").alias("n"), F.count("*").alias("works")))
    total = counts.select(F.sum("n")).scalar()
    often = remove_stop_words(counts.where(F.col("n") > min_n), lexicon, cols=("word1", "word2"))
    first = counts.groupBy("word1").agg(F.sum("n").alias("first"))
    second = counts.groupBy("word2").agg(F.sum("n").alias("second"))
    table = often.join(first, "word1").join(second, "word2").withColumn("total", total)
    n, a, b, every = map(F.col, ("n", "first", "second", "total"))
    cell = lambda count, row, column: F.when(count > 0, count * F.ln(count * every / row / column)).otherwise(0.0)
    score = 2 * (cell(n, a, b) + cell(a - n, a, every - b) + cell(b - n, every - a, b) + cell(every - a - b + n, every - a, every - b))
    kept = table.withColumn("score", score).where((n * every > a.cast("double") * b) & (F.col("score") > min_score))
    return kept.select("word1", "word2", "n", "works", "score")


def collocations(spark: SparkSession, tables_dir: str, min_n: int = 4, min_score: float = 10.83) -> DataFrame:
    """``word1, word2, n, works, score``: the corpus's fixed expressions."""
    pairs = books.tokenize_ngrams_query(spark, tables_dir).select("work_id", "word1", "word2")
    return fixed_expressions(pairs, corpus.lexicon(spark, tables_dir), min_n, min_score)
