"""Queries over the book corpus, each a function of (spark, tables_dir).

``tables_dir`` is the folder holding ``works``, ``book_lines`` and
``stop_words`` as Parquet. Every function returns a lazy DataFrame with the
columns documented in its docstring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.functions.text import normalize_word, word_tokens
from corpuslab.operators import compare, graph, ranking, summaries
from corpuslab.operators.frequency import document_totals, term_counts, term_frequency, tf_idf, word_shares
from corpuslab.operators.tokens import lexicon_for_join, next_token_pairs, remove_stop_words, tokenize_ngrams
from corpuslab.plans import corpus
from corpuslab.session import cut_lineage
from corpuslab.sources import books, catalog
from corpuslab.sources.lexicon import extend_stop_lexicon
from corpuslab.sources.tables import read_table

# ---------------------------------------------------------------- sources


def stop_lexicon_query(spark: SparkSession, tables_dir: str, lexicons=None) -> DataFrame:
    """``word``: the distinct stop words of the chosen lexicons (all by default)."""
    return corpus.lexicon(spark, tables_dir, lexicons)


def extend_stop_lexicon_query(
    spark: SparkSession, tables_dir: str, lexicons=None, extra=("it's",)
) -> DataFrame:
    """``word``: the chosen lexicons plus custom words."""
    return extend_stop_lexicon(corpus.lexicon(spark, tables_dir, lexicons), extra)


def catalog_lookup(spark: SparkSession, tables_dir: str, author: str | None = None) -> DataFrame:
    """Catalogue entries of one author (default: the author of work 100)."""
    works = corpus.works(spark, tables_dir)
    who = author if author is not None else catalog.author_of(works, 100)
    return catalog.catalog_lookup(works, who)


def catalog_head(spark: SparkSession, tables_dir: str, author: str | None = None, k: int = 30) -> DataFrame:
    """The first ``k`` entries of one author by work id: ``work_id, title, author, position``."""
    works = corpus.works(spark, tables_dir)
    who = author if author is not None else catalog.author_of(works, 100)
    return catalog.catalog_head(works, who, k)


def label_documents(spark: SparkSession, tables_dir: str, mapping=None, default: str = "other") -> DataFrame:
    """``work_id, label`` for every work with lines; titles by default."""
    lines = read_table(spark, tables_dir, "book_lines")
    return catalog.label_documents(lines, mapping, corpus.works(spark, tables_dir), default)


def book_lines_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``work_id, line_no, text, fetched_at, versions``: the current version of each line."""
    return books.latest_lines(read_table(spark, tables_dir, "book_lines"))


def read_text_corpus(spark: SparkSession, tables_dir: str, ids=None) -> DataFrame:
    """``work_id, line_no, text``: body lines without licence header and footer."""
    return books.read_text_corpus(read_table(spark, tables_dir, "book_lines"), ids)


def strip_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``work_id, start_line, end_line, kept_lines, dropped_lines`` per work."""
    return books.boilerplate_report(read_table(spark, tables_dir, "book_lines"))


# ---------------------------------------------------------------- tokens


def tokenize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``work_id, line_no, pos, word``: one row per token of the body lines."""
    return corpus.tokens(spark, tables_dir)


def remove_stop_words_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``work_id, line_no, pos, word``: tokens that are not stop words."""
    return corpus.kept_tokens(spark, tables_dir)


def tokenize_ngrams_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``work_id, line_no, pos, word1, word2``: adjacent tokens inside each line."""
    return tokenize_ngrams(corpus.body(spark, tables_dir), keys=["work_id", "line_no"])


def ngrams_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``work_id, line_no, pos, word1, word2``: consecutive kept tokens per work.

    Pairs bridge removed stop words and cross line breaks, never works.
    """
    kept = corpus.kept_tokens(spark, tables_dir)
    return next_token_pairs(kept, by=["work_id"], order=["line_no", "pos"]).select(
        "work_id", "line_no", "pos", "word1", "word2"
    )


# ---------------------------------------------------------------- counts


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, n`` over the whole corpus after stop-word removal."""
    return term_counts(corpus.kept_tokens(spark, tables_dir))


def word_counts_by_work(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``work_id, word, n`` after stop-word removal."""
    return corpus.counts_by_work(spark, tables_dir)


def document_totals_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``work_id, total``: kept tokens per work."""
    return document_totals(corpus.counts_by_work(spark, tables_dir), "work_id")


def term_frequency_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``work_id, word, n, total, tf``."""
    return term_frequency(corpus.counts_by_work(spark, tables_dir), "work_id").select(
        "work_id", "word", "n", "total", "tf"
    )


def tf_idf_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``work_id, word, n, tf, idf, tf_idf`` with corpus-wide, unsmoothed idf."""
    return tf_idf(corpus.counts_by_work(spark, tables_dir), "work_id").select(
        "work_id", "word", "n", "tf", "idf", "tf_idf"
    )


def scoped_tf_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``author_id, work_id, word, n, tf, idf, tf_idf`` with idf computed per author."""
    counts = corpus.counts_by_work(spark, tables_dir).join(
        corpus.catalogued_authors(spark, tables_dir), "work_id"
    )
    return tf_idf(counts, "work_id", scope="author_id").select(
        "author_id", "work_id", "word", "n", "tf", "idf", "tf_idf"
    )


# ---------------------------------------------------------------- top-k


def signature_words(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """Each work's ``k`` best words by tf-idf, ties kept.

    ``work_id, word, n, tf, idf, tf_idf, rank``.
    """
    scored = tf_idf_query(spark, tables_dir)
    return ranking.top_with_ties(scored, "tf_idf", k, "work_id").select(
        "work_id", "word", "n", "tf", "idf", "tf_idf", "rank"
    )


def top_tfidf_overall(spark: SparkSession, tables_dir: str, k: int = 30) -> DataFrame:
    """The ``k`` best (work, word) pairs by tf-idf over all works: ``work_id, word, tf_idf, rank``."""
    scored = tf_idf_query(spark, tables_dir).select("work_id", "word", "tf_idf")
    return ranking.top_with_ties(scored, "tf_idf", k).select("work_id", "word", "tf_idf", "rank")


def top_words(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The corpus's ``k`` most frequent words, ties kept: ``word, n, rank``."""
    return ranking.top_with_ties(word_counts(spark, tables_dir), "n", k).select("word", "n", "rank")


def top_words_by_work(spark: SparkSession, tables_dir: str, k: int = 30) -> DataFrame:
    """Each work's ``k`` most frequent words, ties kept: ``work_id, word, n, rank``."""
    counts = corpus.counts_by_work(spark, tables_dir)
    return ranking.top_with_ties(counts, "n", k, "work_id").select("work_id", "word", "n", "rank")


def order_by_best_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart order of signature words: ``word, best, position`` (top word last)."""
    sig = signature_words(spark, tables_dir)
    return ranking.order_by_best_score(sig).select("word", "best", "position")


def author_signature_report(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """Signature words with idf scoped per author: ``author_id, work_id, word, tf_idf, rank``."""
    scored = scoped_tf_idf(spark, tables_dir)
    return ranking.top_with_ties(scored, "tf_idf", k, ["author_id", "work_id"]).select(
        "author_id", "work_id", "word", "tf_idf", "rank"
    )


def book_signature_report_frame(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """Signature words with titles: ``work_id, title, word, n, tf_idf, rank``."""
    sig = signature_words(spark, tables_dir, k)
    titles = corpus.works(spark, tables_dir).select("work_id", "title")
    return sig.join(titles, "work_id", "left").select("work_id", "title", "word", "n", "tf_idf", "rank")


# ---------------------------------------------------------------- vocabularies


def normalized_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``author_id, word, n``: normalised words per author, the null word as its own row.

    Counting per (work, normalised word) happens before the join to the
    catalogue, so the join sees one row per distinct word of each work.
    """
    kept = corpus.kept_tokens(spark, tables_dir)
    per_work = kept.groupBy("work_id", normalize_word(F.col("word")).alias("word")).agg(
        F.count("*").alias("n")
    )
    return (
        per_work.join(corpus.catalogued_authors(spark, tables_dir), "work_id")
        .groupBy("author_id", "word")
        .agg(F.sum("n").alias("n"))
    )


def word_proportions_by_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``author_id, word, n, share``: each normalised word's share of an author's tokens."""
    return word_shares(normalized_word_counts(spark, tables_dir), "author_id").select(
        "author_id", "word", "n", "share"
    )


def pivot_proportions(spark: SparkSession, tables_dir: str, author_a: int = 1, author_b: int = 2) -> DataFrame:
    """``word, share_a, share_b`` for two authors; missing shares stay null."""
    shares = word_proportions_by_author(spark, tables_dir)
    return compare.pivot_shares(shares, "author_id", author_a, author_b)


def compare_vocabularies(spark: SparkSession, tables_dir: str, author_a: int = 1, author_b: int = 2) -> DataFrame:
    """``word, share_a, share_b, log_a, log_b, log_ratio`` for words both authors use."""
    return compare.compare_vocabularies(pivot_proportions(spark, tables_dir, author_a, author_b))


def tf_histogram(spark: SparkSession, tables_dir: str, cap: float = 0.0009, bins: int = 30) -> DataFrame:
    """``work_id, bin, words``: term frequencies per work binned up to ``cap``."""
    tf = term_frequency_query(spark, tables_dir)
    return summaries.histogram(tf, "tf", "work_id", bins, cap)


def work_lengths(lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``work_id, lines, tokens, kept, distinct`` of ``lines`` (``work_id, text``), read once.

    Every line gives at least one row: one without a position if it has no
    tokens, else one at position 0. So the count table that tells how often a
    work uses each word also counts its lines.
    """
    tokens = lines.select("work_id", F.posexplode_outer(word_tokens(F.col("text"))).alias("pos", "word"))
    counts = tokens.groupBy("work_id", "word").agg(
        F.count("word").alias("n"), F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("lines")
    )
    stop = lexicon_for_join(lexicon).withColumn("stop", F.lit(True))
    kept = F.col("word").isNotNull() & F.col("stop").isNull()
    return counts.join(stop, "word", "left").groupBy("work_id").agg(
        F.sum("lines").alias("lines"),
        F.sum("n").alias("tokens"),
        F.sum(F.when(kept, F.col("n")).otherwise(0)).alias("kept"),
        F.count_if(kept).alias("distinct"),
    )


def work_length_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``work_id, title, lines, tokens, kept, distinct`` per work with body lines."""
    lengths = work_lengths(corpus.body(spark, tables_dir), corpus.lexicon(spark, tables_dir))
    titles = corpus.works(spark, tables_dir).select("work_id", "title")
    return lengths.join(titles, "work_id", "left").select("work_id", "title", "lines", "tokens", "kept", "distinct")


# ---------------------------------------------------------------- bigram graph


def bigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``work_id, word1, word2, n``: in-line pairs without stop words, counted per work."""
    pairs = tokenize_ngrams_query(spark, tables_dir)
    clean = remove_stop_words(pairs, corpus.lexicon(spark, tables_dir), cols=("word1", "word2"))
    return clean.groupBy("work_id", "word1", "word2").agg(F.count("*").alias("n"))


def bigram_graph(spark: SparkSession, tables_dir: str, min_n: int = 4) -> DataFrame:
    """``work_id, src, dst, n``: edges of the frequent-bigram multigraph."""
    return graph.bigram_edges(bigram_counts(spark, tables_dir), min_n)


def stored_bigram_graph(spark: SparkSession, tables_dir: str, min_n: int = 4) -> DataFrame:
    """The bigram edge table materialised to checkpoint storage.

    The graph queries read their edges several times (star edges, the vertex
    list, edge counts, the main-component join). The edge table holds only
    the frequent pairs, so it is written once instead of re-tokenising the
    corpus for every read.
    """
    return cut_lineage(bigram_graph(spark, tables_dir, min_n))


def connected_components(spark: SparkSession, tables_dir: str, min_n: int = 4) -> DataFrame:
    """``word, component, size``: weak components of the bigram graph."""
    return graph.components(stored_bigram_graph(spark, tables_dir, min_n))


def graph_summary(spark: SparkSession, tables_dir: str, min_n: int = 4) -> DataFrame:
    """``vertices, edges, components, largest`` of the bigram graph."""
    edges = stored_bigram_graph(spark, tables_dir, min_n)
    return graph.graph_summary(edges, graph.components(edges))


def degree_centrality(spark: SparkSession, tables_dir: str, min_n: int = 4) -> DataFrame:
    """``word, degree``: in-degree plus out-degree in the bigram graph."""
    return graph.degrees(bigram_graph(spark, tables_dir, min_n))


def main_component(spark: SparkSession, tables_dir: str, pick: str = "largest", min_n: int = 4) -> DataFrame:
    """``work_id, src, dst, n, component``: edges of the chosen component."""
    edges = stored_bigram_graph(spark, tables_dir, min_n)
    comps = graph.components(edges)
    return graph.main_component(edges, comps, pick).select("work_id", "src", "dst", "n", "component")


def bigram_network_vertices(main_edges: DataFrame) -> DataFrame:
    """``word, component, degree`` for the vertices of a main-component edge table."""
    # The component label rides along as a grouping key of the degree count.
    return graph.degrees(main_edges, part=["component"]).select("word", "component", "degree")


# ---------------------------------------------------------------- similarity inputs


def rank_by_document(spark: SparkSession, tables_dir: str, min_n: int = 4) -> DataFrame:
    """``work_id, word, n, tf, rank``: dense rank of frequent words per work."""
    tf = term_frequency_query(spark, tables_dir).where(F.col("n") > F.lit(min_n))
    return ranking.dense_rank_by(tf, "n", "work_id").select("work_id", "word", "n", "tf", "rank")


# ---------------------------------------------------------------- approximate


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``work_id, estimate``: distinct kept words per work, plus a null-id corpus row."""
    from corpuslab.operators.sketches import approx_distinct

    return approx_distinct(corpus.kept_tokens(spark, tables_dir), "word", "work_id")


def approx_tf_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``work_id, count, q25, q50, q75, q99`` of term frequency per work."""
    from corpuslab.operators.sketches import approx_quantiles

    return approx_quantiles(term_frequency_query(spark, tables_dir), "tf", "work_id")


def approx_top_words(spark: SparkSession, tables_dir: str, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """``word, n_est``: heavy-hitter words and count estimates from mergeable summaries."""
    from corpuslab.operators.sketches import heavy_hitters

    return heavy_hitters(corpus.kept_tokens(spark, tables_dir), phi, eps)
