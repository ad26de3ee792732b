"""Shared first steps of the book queries: read, merge, cut, tokenize, count.

Every function takes the session and the folder holding the input tables and
returns a lazy DataFrame, so a query composes them and Catalyst sees (and
prunes, pushes down and de-duplicates) the whole plan at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.operators.frequency import term_counts
from corpuslab.operators.tokens import remove_stop_words, tokenize_words
from corpuslab.session import cut_lineage
from corpuslab.sources.books import read_text_corpus
from corpuslab.sources.lexicon import stop_lexicon
from corpuslab.sources.tables import read_table


def lexicon(spark: SparkSession, tables_dir: str, lexicons=None) -> DataFrame:
    return stop_lexicon(read_table(spark, tables_dir, "stop_words"), lexicons)


def works(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "works")


def body(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current body lines of every work: ``work_id, line_no, text``."""
    return read_text_corpus(read_table(spark, tables_dir, "book_lines"))


def tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``work_id, line_no, pos, word`` for every token of the body lines."""
    return tokenize_words(body(spark, tables_dir), keys=["work_id", "line_no"])


def kept_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens that are not stop words (all lexicons)."""
    return remove_stop_words(tokens(spark, tables_dir), lexicon(spark, tables_dir))


def counts_by_work(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``work_id, word, n`` after stop-word removal.

    The count table is far smaller than the token stream and feeds several
    branches of every scoring query (totals, document frequencies, ranks), so
    it is materialised once to checkpoint storage instead of re-tokenising
    the corpus in each branch.
    """
    return cut_lineage(term_counts(kept_tokens(spark, tables_dir), "work_id"))


def counts_by_line_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``work_id, odd, word, n``: kept words on odd and on even lines apart, to test on one what the other taught."""
    odd = (F.col("line_no") % 2 != 0).alias("odd")
    return cut_lineage(kept_tokens(spark, tables_dir).groupBy("work_id", odd, "word").agg(F.count("*").alias("n")))


def catalogued_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``work_id, author_id`` for catalogued works with a known author id."""
    return works(spark, tables_dir).where(F.col("author_id").isNotNull()).select("work_id", "author_id")
