"""End-to-end jobs that store their results.

Each job reads the raw tables with declared schemas, computes its tables,
publishes each one as a new committed version (see ``sources.store``), and
returns its main table read back from storage. ``out_dir`` defaults to the
session's output root (``corpuslab.output.dir`` or the warehouse).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.operators import graph
from corpuslab.plans import books as book_queries
from corpuslab.plans import corpus, documents, topics
from corpuslab.session import cut_lineage, output_path
from corpuslab.sources import books, docx, store, subtitles
from corpuslab.sources.tables import BOOK_LINES, read_table


def _root(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return f"{out_dir.rstrip('/')}/{job}" if out_dir else output_path(spark, job)


def _publish(df: DataFrame, root: str, name: str, partition_by=None, version=None, **options: str) -> DataFrame:
    table = f"{root}/{name}"
    written = store.write_version(df, table, version=version, partition_by=partition_by, **options)
    # The version of this run, with the written schema, so partition columns keep their types.
    return df.sparkSession.read.schema(df.schema).parquet(store.version_path(table, written))


# ---------------------------------------------------------------- book lines


def upsert_book_lines(spark: SparkSession, incoming: DataFrame, root: str) -> DataFrame:
    """Merge downloaded line rows into the stored line tables.

    Two tables are kept: every distinct line version seen (``versions``) and
    the current row per (work_id, line_no) (``current``). Applying rows that
    were already applied changes neither table.
    """
    seen_dir = f"{root}/versions"
    previous = store.read_current(spark, seen_dir, BOOK_LINES)
    rows = incoming.select(*BOOK_LINES.fieldNames())
    if previous is not None:
        rows = rows.unionByName(previous)
    merged = rows.distinct().repartition("work_id", "line_no")
    seen = _publish(merged, root, "versions")
    current = books.latest_lines(seen).repartitionByRange("work_id", "line_no")
    return _publish(current, root, "current")


def book_lines_latest_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``work_id, line_no, text, fetched_at, versions``: the current lines of the given table, stored.

    ``upsert_book_lines`` merges downloads into lines that are stored already.
    """
    current = books.latest_lines(read_table(spark, tables_dir, "book_lines"))
    return _publish(current.repartitionByRange("work_id", "line_no"), _root(spark, out_dir, "book_lines"), "current")


def ingest_book_corpus(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Curated body lines with catalogue data: ``work_id, line_no, text, title, author, author_id``.

    Also stores the works whose lines have no catalogue entry. The curated
    table is partitioned by work; rows are range-partitioned by (work, line)
    first, so one very large work is written by several tasks.
    """
    root = _root(spark, out_dir, "book_corpus")
    lines = read_table(spark, tables_dir, "book_lines")
    works = corpus.works(spark, tables_dir).select("work_id", "title", "author", "author_id")
    body = books.read_text_corpus(lines)
    curated = body.join(works, "work_id", "left").select(
        "work_id", "line_no", "text", "title", "author", "author_id"
    )
    missing = lines.select("work_id").distinct().join(works, "work_id", "left_anti")
    _publish(missing, root, "uncatalogued_works")
    out = _publish(
        curated.repartitionByRange("work_id", "line_no"), root, "lines", partition_by=["work_id"]
    )
    return out.select("work_id", "line_no", "text", "title", "author", "author_id")


def book_signature_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = 15) -> DataFrame:
    """Stored signature words of every work with titles: ``work_id, title, word, n, tf_idf, rank``."""
    root = _root(spark, out_dir, "book_signatures")
    report = book_queries.book_signature_report_frame(spark, tables_dir, k)
    return _publish(report, root, "signatures").select("work_id", "title", "word", "n", "tf_idf", "rank")


# ---------------------------------------------------------------- networks


def book_bigram_network(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, min_n: int = 4, pick: str = "largest"
) -> DataFrame:
    """Stored main-component edges and vertices: returns ``word, component, degree``."""
    root = _root(spark, out_dir, "book_network")
    edges = book_queries.stored_bigram_graph(spark, tables_dir, min_n)
    comps = graph.components(edges)
    main = graph.main_component(edges, comps, pick).select("work_id", "src", "dst", "n", "component")
    main = _publish(main, root, "edges")
    verts = book_queries.bigram_network_vertices(main)
    return _publish(verts, root, "vertices").select("word", "component", "degree")


# ---------------------------------------------------------------- topics


def book_topic_model(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = 3, seed: int = 1234
) -> DataFrame:
    """Fit topics and store the model, beta, top terms and gamma tables.

    Returns ``work_id, title, topic, gamma, dominant`` for catalogued works.
    """
    root = _root(spark, out_dir, "book_topics")
    run = topics.book_topics(spark, tables_dir, k=k, seed=seed)
    version = run.store(root)
    _publish(run.document_topics(), root, "document_topics", version=version)
    return _publish(topics.titled(spark, tables_dir, run), root, "dominant_topics", version=version)


def docx_topic_model(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = 3, seed: int = 1234
) -> DataFrame:
    """Fit topics over the Word documents and store the model, beta, top terms and gamma tables.

    Returns ``doc, topic, gamma, dominant``; files with one name are one document.
    """
    root = _root(spark, out_dir, "docx_topics")
    run = topics.TopicRun(cut_lineage(documents.docx_counts(spark, tables_dir)), "doc", k=k, seed=seed)
    return _publish(run.dominant_topics(), root, "document_topics", version=run.store(root))


# ---------------------------------------------------------------- subtitles and Word files


def ingest_subtitle_series(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored cue table partitioned by series and season, plus quarantine tables.

    Returns ``path, series, season_num, episode_num, cue_id, time_in, time_out, text``.
    """
    root = _root(spark, out_dir, "subtitles")
    files = read_table(spark, tables_dir, "subtitle_files")
    _publish(subtitles.undecodable_files(files), root, "quarantine_files")
    _publish(subtitles.bad_cues(files), root, "quarantine_cues")
    cues = _publish(subtitles.read_subtitle_cues(files), root, "cues", partition_by=["series", "season_num"])
    return cues.select(*subtitles.CUE_COLUMNS)


def ingest_word_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored paragraph table of kept Word files, with quarantine and copy records.

    Returns ``path, doc, para_no, text, modified_at``.
    """
    root = _root(spark, out_dir, "word_files")
    files = read_table(spark, tables_dir, "word_files")
    parsed = cut_lineage(docx.parse_docx(files))
    landed = docx.parsed_files(parsed)
    _publish(docx.unreadable(landed), root, "quarantine")
    _publish(docx.skipped_copies(landed), root, "skipped_copies")
    paras = docx.parsed_paragraphs(parsed).join(docx.first_copies(landed), "path", "left_semi")
    return _publish(paras, root, "paragraphs")


# ---------------------------------------------------------------- similarity


def book_series_similarity(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, cap: int = 1000, min_n: int = 4
) -> DataFrame:
    """For each work, the series it shares most prominent words with: ``work_id, series, affinity``.

    Ingests the subtitle files, stores the rank-product and affinity tables,
    and returns the best series per work (ties kept).
    """
    from corpuslab.operators import compare, ranking
    from corpuslab.operators.frequency import term_counts, term_frequency
    from corpuslab.operators.tokens import remove_stop_words, tokenize_words

    root = _root(spark, out_dir, "similarity")
    cues = ingest_subtitle_series(spark, tables_dir, out_dir)
    toks = remove_stop_words(
        tokenize_words(cues.select("series", "season_num", "episode_num", "cue_id", "text"),
                       keys=["series", "season_num", "episode_num", "cue_id"]),
        corpus.lexicon(spark, tables_dir),
    )
    tf = term_frequency(term_counts(toks, "series"), "series")
    series_ranks = ranking.dense_rank_by(tf, "n", "series")
    scores = compare.packed_rank_products(book_queries.rank_by_document(spark, tables_dir, min_n), series_ranks)
    scores = _publish(scores, root, "rank_products", compression="zstd")
    aff = _publish(compare.affinity(compare.shared_prominent(scores, cap)), root, "corpus_affinity")
    return ranking.top_with_ties(aff, "affinity", 1, "work_id").select("work_id", "series", "affinity")
