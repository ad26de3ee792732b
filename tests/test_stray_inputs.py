"""Odd files beside good ones, and tables that change between runs. All texts are made up for the tests."""

import datetime
import io
import zipfile

from corpuslab.plans import jobs, series
from corpuslab.sources import docx, subtitles
from corpuslab.streaming import lines as line_streams

CUE = "{}\n00:00:01,000 --> 00:00:02,000\nHello\n\n"


def _files(spark, texts):
    at = datetime.datetime(2026, 1, 1)
    rows = [(path, at, len(text), bytearray(text.encode())) for path, text in texts.items()]
    return spark.createDataFrame(rows, "path string, modified_at timestamp, length long, content binary")


def test_stray_subtitle_paths_and_long_cue_ids_stop_nothing(spark):
    root = "/landing/series/ab%20Show"
    files = _files(spark, {f"{root}/Season%202/Show%20S02E03.srt": CUE.format(1), f"{root}/Specials/extra.srt": CUE.format(2) + CUE.format("9" * 30)})
    cues = {(r.season_num, r.episode_num, r.cue_id) for r in subtitles.read_subtitle_cues(files).collect()}
    assert cues == {(2, 3, 1), (None, None, 2)}
    assert [(r.cue_id, r.reason) for r in subtitles.bad_cues(files).collect()] == [(None, "no cue id")]


def test_short_subtitle_paths_give_their_cues(spark, out_dir):
    paths = ["x.srt", "/S01E02.srt", "Season%203/x.srt", "/Season%204/x.srt", "Show/Season%205/x%20S05E06.srt"]
    files = _files(spark, {path: CUE.format(i) for i, path in enumerate(paths)})
    want = [(None, None, None), (None, None, 2), (None, 3, None), (None, 4, None), ("Show", 5, 6)]
    cues = subtitles.read_subtitle_cues(files).orderBy("cue_id")
    assert [(r.series, r.season_num, r.episode_num) for r in cues.collect()] == want
    files.write.parquet(f"{out_dir}/subtitle_files.parquet")
    assert jobs.ingest_subtitle_series(spark, out_dir, f"{out_dir}/stored").count() == len(paths)


def test_latest_lines_follow_the_given_table(spark, out_dir):
    at = datetime.datetime(2026, 1, 1)
    for name, works in (("a", [1, 2]), ("b", [3])):
        lines = spark.createDataFrame([(w, 1, "text", at) for w in works], "work_id long, line_no long, text string, fetched_at timestamp")
        lines.write.parquet(f"{out_dir}/{name}/book_lines.parquet")
    found = [sorted(r.work_id for r in jobs.book_lines_latest_job(spark, f"{out_dir}/{name}", f"{out_dir}/stored").collect()) for name in "aba"]
    assert found == [[1, 2], [3], [1, 2]]


def test_line_stream_follows_rewritten_lines_and_stop_words(spark, out_dir):
    at = datetime.datetime(2026, 1, 1)

    def put(name, rows, schema, mode="overwrite"):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode(mode).parquet(f"{out_dir}/{name}.parquet")

    def counts():
        found = line_streams.book_lines_stream_word_counts(spark, out_dir, f"{out_dir}/state")
        return {(r.work_id, r.word): r.n for r in found.collect()}

    lines = "work_id long, line_no long, text string, fetched_at timestamp"
    put("stop_words", [("the", "x")], "word string, lexicon string")
    put("book_lines", [(1, 1, "red red the", at)], lines)
    assert counts() == {(1, "red"): 2}
    put("book_lines", [(2, 1, "owl", at)], lines, "append")
    assert counts() == {(1, "red"): 2, (2, "owl"): 1}
    put("book_lines", [(3, 1, "blue the", at)], lines)
    assert counts() == {(3, "blue"): 1}
    put("stop_words", [("blue", "x")], "word string, lexicon string")
    assert counts() == {(3, "the"): 1}


def test_seasons_without_a_number_keep_their_words(spark, out_dir):
    root = "/landing/series/ab%20Show"
    cue = "1\n00:00:01,000 --> 00:00:02,000\n{}\n"
    texts = {f"{root}/Season%201/Show%20S01E01.srt": "owl owl fox", f"{root}/Specials/extra.srt": "fox 12 sun sun"}
    _files(spark, {p: cue.format(t) for p, t in texts.items()}).write.parquet(f"{out_dir}/subtitle_files.parquet")
    spark.createDataFrame([("the", "x")], "word string, lexicon string").write.parquet(f"{out_dir}/stop_words.parquet")
    signature = {(r.season_num, r.word, r["rank"]) for r in series.season_signature_words(spark, out_dir).collect()}
    assert signature == {(1, "owl", 1), (None, "sun", 2), (None, "12", 3), (1, "fox", 4), (None, "fox", 4)}
    shares = {(r.season_num, r.word): (r.n, round(r.share, 6)) for r in series.season_word_shares(spark, out_dir).collect()}
    assert shares == {(1, "owl"): (2, 0.666667), (1, "fox"): (1, 0.333333), (None, "fox"): (1, 0.25), (None, None): (1, 0.25), (None, "sun"): (2, 0.5)}


def _package(body):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        package.writestr(docx.DOCUMENT_PART, f'<w:document xmlns:w="{docx.W_NS[1:-1]}"><w:body>{body}</w:body></w:document>')
    return out.getvalue()


def test_encrypted_entries_and_text_boxes():
    good = _package("<w:p><w:r><w:t>outer</w:t></w:r><w:p><w:r><w:t>boxed</w:t></w:r></w:p></w:p><w:p><w:r><w:t>next</w:t></w:r></w:p>")
    assert docx._paragraphs(good) == (["outer", "boxed", "next"], None)
    locked = bytearray(good)
    for sign, flags in ((b"PK\x03\x04", 6), (b"PK\x01\x02", 8)):
        locked[locked.index(sign) + flags] |= 1  # marks the entry as encrypted
    assert docx._paragraphs(bytes(locked)) == ([], "not a readable zip: RuntimeError")


def test_word_documents_topics_and_shared_words(spark, out_dir):
    from corpuslab.plans import documents

    at = datetime.datetime(2026, 1, 1)
    text = "<w:p><w:r><w:t>" + "owl " * 6 + "fox " * 5 + "sun</w:t></w:r></w:p>"
    rows = [("/w/A.docx", at, 1, bytearray(_package(text))), ("/w/A (copy).docx", at + datetime.timedelta(1), 1, bytearray(_package(text)))]
    rows[1] = (*rows[1][:3], rows[0][3])
    spark.createDataFrame(rows, "path string, modified_at timestamp, length long, content binary").write.parquet(f"{out_dir}/word_files.parquet")
    _files(spark, {"/landing/series/ab%20Show/Season%201/Show%20S01E01.srt": "1\n00:00:01,000 --> 00:00:02,000\nfox fox owl\n"}).write.parquet(f"{out_dir}/subtitle_files.parquet")
    spark.createDataFrame([("the", "x")], "word string, lexicon string").write.parquet(f"{out_dir}/stop_words.parquet")
    shared = [tuple(r)[1:] for r in documents.docx_shared_prominent_words(spark, out_dir).orderBy("position").collect()]
    assert shared == [("A", "fox", 2, 1), ("A", "owl", 2, 2)]
    topics = jobs.docx_topic_model(spark, out_dir, f"{out_dir}/stored").collect()
    assert sorted(r.topic for r in topics) == [1, 2, 3] and {r.doc for r in topics} == {"A"}
    assert abs(sum(r.gamma for r in topics) - 1) < 1e-9 and sum(r.dominant for r in topics) == 1
    assert [r.path for r in jobs.ingest_word_files(spark, out_dir, f"{out_dir}/stored").collect()] == ["/w/A.docx"]
