"""Queries over landed Word documents, and the stacked three-corpus table.

A Word file is one document (a book). Besides top words and signature
words, the documents get the same network and similarity analyses as the
line corpus: a bigram network built from paragraphs, and the number of
prominent words each document shares with each subtitle series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.operators import compare, graph, ranking
from corpuslab.operators.frequency import term_counts, term_frequency, tf_idf
from corpuslab.operators.tokens import remove_stop_words, tokenize_ngrams, tokenize_words
from corpuslab.plans import corpus, series
from corpuslab.session import cut_lineage
from corpuslab.sources import docx
from corpuslab.sources.tables import read_table


def read_docx_paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``path, doc, para_no, text`` for every readable Word file."""
    return docx.read_docx_paragraphs(read_table(spark, tables_dir, "word_files"))


def kept_paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``path, doc, para_no, text, modified_at`` of files that are not later copies."""
    parsed = cut_lineage(docx.parse_docx(read_table(spark, tables_dir, "word_files")))
    kept = docx.first_copies(docx.parsed_files(parsed))
    return docx.parsed_paragraphs(parsed).join(kept, "path", "left_semi")


def docx_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc, word, n`` over kept paragraphs after stop-word removal."""
    paras = kept_paragraphs(spark, tables_dir).select("doc", "para_no", "text")
    toks = tokenize_words(paras, keys=["doc", "para_no"])
    kept = remove_stop_words(toks, corpus.lexicon(spark, tables_dir))
    return term_counts(kept, "doc")


def docx_top_words(spark: SparkSession, tables_dir: str, k: int = 30) -> DataFrame:
    """``doc, word, n, rank``: each document's ``k`` most frequent words, ties kept."""
    return ranking.top_with_ties(docx_counts(spark, tables_dir), "n", k, "doc").select(
        "doc", "word", "n", "rank"
    )


def docx_signature_words(spark: SparkSession, tables_dir: str, k: int = 30) -> DataFrame:
    """``doc, word, tf_idf, rank``: the ``k`` best (document, word) pairs by tf-idf."""
    scored = tf_idf(docx_counts(spark, tables_dir), "doc").select("doc", "word", "tf_idf")
    return ranking.top_with_ties(scored, "tf_idf", k).select("doc", "word", "tf_idf", "rank")


def paragraph_network(
    paragraphs: DataFrame, lexicon: DataFrame, min_n: int = 4, pick: str = "largest"
) -> DataFrame:
    """Main component of a paragraph corpus's bigram graph: ``doc, src, dst, n, component``.

    ``paragraphs`` has ``doc, para_no, text``. Words are paired inside each
    paragraph, pairs holding a stop word are dropped, pairs are counted per
    document and kept when the count exceeds ``min_n`` (one edge per
    document and pair). The edge table is materialised once, since the
    component rounds and the final selection all read it.
    """
    pairs = tokenize_ngrams(paragraphs.select("doc", "para_no", "text"), keys=["doc", "para_no"])
    clean = remove_stop_words(pairs, lexicon, cols=("word1", "word2"))
    counts = clean.groupBy("doc", "word1", "word2").agg(F.count("*").alias("n"))
    edges = cut_lineage(graph.bigram_edges(counts, min_n, group="doc"))
    comps = graph.components(edges)
    return graph.main_component(edges, comps, pick, group="doc").select("doc", "src", "dst", "n", "component")


def docx_bigram_network(spark: SparkSession, tables_dir: str, min_n: int = 4) -> DataFrame:
    """``word, component, degree``: vertices of the Word documents' main bigram component.

    Degree is in-degree plus out-degree over the main component's edges,
    counting parallel edges (one per document) and a self-loop twice.
    """
    main = paragraph_network(kept_paragraphs(spark, tables_dir), corpus.lexicon(spark, tables_dir), min_n)
    return graph.degrees(main, part=["component"]).select("word", "component", "degree")


def document_series_words(
    doc_counts: DataFrame, series_ranks: DataFrame, min_n: int = 4, cap: int = 1000
) -> DataFrame:
    """``series, doc, word, score``: the prominent words that each series and document share.

    ``doc_counts`` has ``doc, word, n`` (stop words removed); ``series_ranks``
    has ``series, word, tf, rank``. A document's words with ``n > min_n`` are
    dense-ranked by count (tf uses the full document total); a shared word
    scores the product of its two ranks and is kept when the score is below
    ``cap``.
    """
    tf = term_frequency(doc_counts, "doc").where(F.col("n") > F.lit(min_n))
    doc_ranks = ranking.dense_rank_by(tf, "n", "doc")
    return compare.prominent_products(doc_ranks, series_ranks, cap, doc="doc").select("series", "doc", "word", "score")


def document_series_affinity(
    doc_counts: DataFrame, series_ranks: DataFrame, min_n: int = 4, cap: int = 1000
) -> DataFrame:
    """``series, doc, affinity``: number of prominent words shared; pairs without one have no row."""
    return compare.affinity(document_series_words(doc_counts, series_ranks, min_n, cap), keys=("series", "doc"))


def docx_shared_prominent_words(spark: SparkSession, tables_dir: str, min_n: int = 4, cap: int = 1000) -> DataFrame:
    """``series, doc, word, score, position``: shared prominent words in the similarity chart's order."""
    words = document_series_words(
        docx_counts(spark, tables_dir), series.rank_corpus(spark, tables_dir), min_n, cap
    )
    return ranking.order_positions(words, [F.col("score").asc(), F.col("word").asc()], ["series", "doc"])


def docx_series_affinity(spark: SparkSession, tables_dir: str, min_n: int = 4, cap: int = 1000) -> DataFrame:
    """``series, doc, affinity``: how many prominent words each Word document shares with each series."""
    return document_series_affinity(
        docx_counts(spark, tables_dir), series.rank_corpus(spark, tables_dir), min_n, cap
    )


def union_corpora(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``corpus, doc, unit, text``: book lines, Word paragraphs and subtitle cues stacked.

    A cue's ``doc`` is its series and season, or the series alone without a season number.
    """
    book = corpus.body(spark, tables_dir).select(
        F.lit("book").alias("corpus"),
        F.col("work_id").cast("string").alias("doc"),
        F.col("line_no").alias("unit"),
        "text",
    )
    word = read_docx_paragraphs(spark, tables_dir).select(
        F.lit("docx").alias("corpus"), "doc", F.col("para_no").alias("unit"), "text"
    )
    cues = series.read_subtitle_cues(spark, tables_dir).select(
        F.lit("series").alias("corpus"),
        F.concat("series", F.coalesce(F.concat(F.lit(" S"), F.col("season_num").cast("string")), F.lit(""))).alias("doc"),
        F.col("cue_id").alias("unit"),
        "text",
    )
    return book.unionByName(word).unionByName(cues)
