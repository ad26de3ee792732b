"""Queries over subtitle series and the book-to-series similarity.

A series is a folder of seasons; each season holds one .srt file per
episode. For frequency work a whole series (or one season) is a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.functions.text import normalize_word
from corpuslab.operators import compare, graph, ranking
from corpuslab.operators.frequency import term_counts, term_frequency, tf_idf, word_shares
from corpuslab.operators.tokens import next_token_pairs, remove_stop_words, tokenize_words
from corpuslab.plans import books, corpus
from corpuslab.session import cut_lineage
from corpuslab.sources import subtitles
from corpuslab.sources.tables import read_table


def read_subtitle_cues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``path, series, season_num, episode_num, cue_id, time_in, time_out, text``."""
    return subtitles.read_subtitle_cues(read_table(spark, tables_dir, "subtitle_files"))


def cue_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept cue tokens: ``series, season_num, episode_num, cue_id, pos, word``."""
    cues = read_subtitle_cues(spark, tables_dir).select(
        "series", "season_num", "episode_num", "cue_id", "text"
    )
    toks = tokenize_words(cues, keys=["series", "season_num", "episode_num", "cue_id"])
    return remove_stop_words(toks, corpus.lexicon(spark, tables_dir))


def rank_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``series, word, n, tf, rank``: dense frequency rank of every word of each series."""
    counts = term_counts(cue_tokens(spark, tables_dir), "series")
    tf = term_frequency(counts, "series")
    return ranking.dense_rank_by(tf, "n", "series").select("series", "word", "n", "tf", "rank")


def season_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return term_counts(cue_tokens(spark, tables_dir), ["series", "season_num"])


def top_words_by_season(spark: SparkSession, tables_dir: str, k: int = 30) -> DataFrame:
    """``series, season_num, word, n, rank``: each season's ``k`` most frequent words, ties kept."""
    counts = season_counts(spark, tables_dir)
    return ranking.top_with_ties(counts, "n", k, ["series", "season_num"]).select(
        "series", "season_num", "word", "n", "rank"
    )


def order_by_mean_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``series, word, mean, position``: chart order of seasonal top words by mean count."""
    top = top_words_by_season(spark, tables_dir)
    return ranking.order_by_mean_score(top, "n", "series").select("series", "word", "mean", "position")


def season_signature_words(spark: SparkSession, tables_dir: str, k: int = 30) -> DataFrame:
    """``series, season_num, word, tf_idf, rank``: top ``k`` (season, word) pairs per series.

    Seasons are the documents and idf is computed within each series. Cues
    without a season number count as one more season, -1 while joining.
    """
    counts = season_counts(spark, tables_dir).fillna(-1, ["season_num"])
    scored = tf_idf(counts, "season_num", scope="series")
    return ranking.top_with_ties(scored, "tf_idf", k, "series").select(
        "series", F.nullif("season_num", F.lit(-1)).alias("season_num"), "word", "tf_idf", "rank"
    )


def season_word_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``series, season_num, word, n, share``: each normalised word's share of its season's kept tokens.

    For comparing the vocabularies of a series' seasons. Words without an
    ASCII letter share the null word; cues without a season number are a
    season of their own.
    """
    words = season_counts(spark, tables_dir).fillna(-1, ["season_num"]).withColumn("word", normalize_word(F.col("word")))
    counts = words.groupBy("series", "season_num", "word").agg(F.sum("n").alias("n"))
    return word_shares(counts, ["series", "season_num"]).select(
        "series", F.nullif("season_num", F.lit(-1)).alias("season_num"), "word", "n", "share"
    )


def series_bigram_network(spark: SparkSession, tables_dir: str, min_n: int = 2) -> DataFrame:
    """``series, word, component, degree``: largest component of each series' bigram graph.

    Kept tokens are paired with the next kept token of the same season in
    (episode, cue, position) order, so pairs cross cues and episodes but not
    seasons. A pair counts per season and is kept when its count exceeds
    ``min_n``.
    """
    toks = cue_tokens(spark, tables_dir)
    pairs = next_token_pairs(
        toks, by=["series", "season_num"], order=["episode_num", "cue_id", "pos"]
    )
    counts = pairs.groupBy("series", "season_num", "word1", "word2").agg(F.count("*").alias("n"))
    edges = cut_lineage(
        counts.where(F.col("n") > F.lit(min_n)).select(
            "series", "season_num", F.col("word1").alias("src"), F.col("word2").alias("dst"), "n"
        )
    )
    comps = graph.components(edges, part=["series"])
    main = graph.main_component(edges, comps, "largest", part=["series"], group="season_num")
    return graph.degrees(main, part=["series", "component"]).select("series", "word", "component", "degree")


# ---------------------------------------------------------------- similarity


def rank_products(spark: SparkSession, tables_dir: str, min_n: int = 4) -> DataFrame:
    """``series, work_id, word, work_rank, series_rank, score, tf_gap`` for shared words."""
    return compare.rank_products(
        books.rank_by_document(spark, tables_dir, min_n), rank_corpus(spark, tables_dir)
    )


def _prominent_products(spark: SparkSession, tables_dir: str, cap: int, min_n: int = 4) -> DataFrame:
    return compare.prominent_products(
        books.rank_by_document(spark, tables_dir, min_n), rank_corpus(spark, tables_dir), cap
    )


def shared_prominent_words(spark: SparkSession, tables_dir: str, cap: int = 1000) -> DataFrame:
    """``series, work_id, word, score, position``: shared words with rank product below ``cap``."""
    shared = _prominent_products(spark, tables_dir, cap)
    return ranking.order_positions(
        shared.select("series", "work_id", "word", "score"),
        [F.col("score").asc(), F.col("word").asc()],
        ["series", "work_id"],
    )


def corpus_affinity(spark: SparkSession, tables_dir: str, cap: int = 1000) -> DataFrame:
    """``series, work_id, affinity``: number of shared prominent words."""
    shared = _prominent_products(spark, tables_dir, cap)
    return compare.affinity(shared).select("series", "work_id", "affinity")


def book_series_similarity_frame(spark: SparkSession, tables_dir: str, cap: int = 1000) -> DataFrame:
    """``work_id, series, affinity``: for each work the series with its greatest affinity."""
    aff = corpus_affinity(spark, tables_dir, cap)
    return ranking.top_with_ties(aff, "affinity", 1, "work_id").select("work_id", "series", "affinity")


def align_scores(spark: SparkSession, tables_dir: str, series: str | None = None) -> DataFrame:
    """``word, work_id, score``: one series' rank products on a word x work grid.

    The default series is the smallest series name.
    """
    scores = rank_products(spark, tables_dir)
    if series is None:
        chosen = read_subtitle_cues(spark, tables_dir).select(F.min("series")).scalar()
    else:
        chosen = F.lit(series)
    # Stored, as the grid reads the scores for its words, its works and its cells.
    one = cut_lineage(scores.where(F.col("series") == chosen))
    return compare.align_scores(one).select("word", "work_id", "score")
