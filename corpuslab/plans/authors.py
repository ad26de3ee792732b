"""What sets authors and works apart: words typical of an author, and names among signature words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.functions.text import spelled_tokens, word_tokens
from corpuslab.operators import ranking, style
from corpuslab.operators.frequency import term_counts, tf_idf
from corpuslab.operators.tokens import remove_stop_words
from corpuslab.plans import books, corpus
from corpuslab.session import cut_lineage


def keywords(counts: DataFrame, k: int = 15) -> DataFrame:
    """Each author's ``k`` words of greatest keyness against all other authors, ties kept.

    ``counts`` has ``author_id, word, n``; null words only add to the totals.
    Keyness is the log-likelihood ratio of one common share of the word
    against a share for each side, so a rare word needs more than chance to
    rank high. Only words that the author uses more than the others qualify.
    A single author has nobody to compare with and gives no rows.
    """
    everything = counts.select(F.sum("n")).scalar()
    own = counts.groupBy("author_id").agg(F.sum("n").alias("_own"))
    used = counts.where(F.col("word").isNotNull()).groupBy("word").agg(F.sum("n").alias("_used"))
    n, others = F.col("n"), F.col("_used") - F.col("n")
    expected = F.col("_used") / everything
    sides = (
        counts.join(own, "author_id")
        .join(used, "word")
        .withColumn("share", n / F.col("_own"))
        .withColumn("other_share", F.try_divide(others, everything - F.col("_own")))
        .where(F.col("share") > F.col("other_share"))
    )
    unused = F.when(others == 0, F.lit(0.0)).otherwise(others * F.ln(F.col("other_share") / expected))
    scored = sides.withColumn("keyness", 2 * (n * F.ln(F.col("share") / expected) + unused))
    return ranking.top_with_ties(scored, "keyness", k, "author_id").select(
        "author_id", "word", "n", "share", "other_share", "keyness", "rank"
    )


def author_keywords(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """``author_id, word, n, share, other_share, keyness, rank``: the words that set each author apart."""
    return keywords(cut_lineage(books.normalized_word_counts(spark, tables_dir)), k)


def name_shares(lines: DataFrame, lexicon: DataFrame, k: int = 15) -> DataFrame:
    """``work_id, total, words, names, name_share``: how many of a work's signature words are names.

    ``lines`` has ``work_id, text``. A word is a name in a work that spells it
    with an upper-case first letter every time. Spelling is noted while words
    are counted, so the text is read once.
    """
    both = F.arrays_zip(word_tokens(F.col("text")).alias("word"), spelled_tokens(F.col("text")).alias("spelled"))
    tokens = lines.select("work_id", F.explode_outer(both).alias("_token")).select("work_id", "_token.word", "_token.spelled")
    kept = remove_stop_words(tokens.where(F.col("word").isNotNull()), lexicon)
    counts = kept.groupBy("work_id", "word").agg(
        F.count("*").alias("n"), F.bool_and(F.col("spelled").rlike(r"^\p{Lu}")).alias("name")
    )
    signature = ranking.top_with_ties(tf_idf(cut_lineage(counts), "work_id"), "tf_idf", k, "work_id")
    return (
        signature.groupBy("work_id", "total")
        .agg(F.count("*").alias("words"), F.count_if("name").alias("names"))
        .withColumn("name_share", F.col("names") / F.col("words"))
    )


def signature_name_report(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """``work_id, title, author_id, total, words, names, name_share`` for each work with signature words.

    Title and author are null for works missing from the catalogue.
    """
    shares = name_shares(corpus.body(spark, tables_dir), corpus.lexicon(spark, tables_dir), k)
    known = corpus.works(spark, tables_dir).select("work_id", "title", "author_id")
    return shares.join(known, "work_id", "left").select(
        "work_id", "title", "author_id", "total", "words", "names", "name_share"
    )


ATTRIBUTION = "work_id long, author_id long, nearest_author_id long, distance double"


def attribution(counts: DataFrame, works: DataFrame, k: int = 150) -> DataFrame:
    """``work_id, author_id, nearest_author_id, distance``: whose style each work is closest to.

    ``counts`` has ``work_id, word, n`` with stop words, ``works`` has
    ``work_id, author_id``. The ``k`` most frequent words are the markers.
    """
    scores = style.marker_scores(counts, k)
    if scores is None:
        return counts.sparkSession.createDataFrame([], ATTRIBUTION)
    return style.nearest_authors(scores, works.select("work_id", "author_id"))


def work_attribution(spark: SparkSession, tables_dir: str, k: int = 150) -> DataFrame:
    """``work_id, author_id, nearest_author_id, distance``: an author to suggest for each work.

    For a work of known author this checks the method, as the work itself
    never counts towards the author's profile.
    """
    counts = cut_lineage(term_counts(corpus.tokens(spark, tables_dir), "work_id"))
    return attribution(counts, corpus.works(spark, tables_dir), k)
