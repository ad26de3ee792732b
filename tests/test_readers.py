"""Readers on small files built by the tests.

All file contents here are made up for the tests.
"""

import datetime as dt
import io
import zipfile

from pyspark.sql import functions as F

from corpuslab.sources import books, docx, subtitles
from corpuslab.sources.tables import BOOK_LINES, LANDED_FILES

T0 = dt.datetime(2026, 1, 1)


def landed(spark, files):
    return spark.createDataFrame(
        [(p, T0 + dt.timedelta(minutes=i), len(c), bytearray(c)) for i, (p, c) in enumerate(files)],
        LANDED_FILES,
    )


def test_boilerplate_cut_and_versions(spark):
    lines = [
        (11, 0, "Header licence", T0),
        (11, 1, "  *** start of the archive edition of X ***", T0),
        (11, 2, "first body line\r", T0),
        (11, 3, "", T0),
        (11, 4, "third body line", T0),
        (11, 5, "*** END OF THE ARCHIVE EDITION OF X ***", T0),
        (11, 6, "footer", T0),
        (11, 4, "third body line, revised", T0 + dt.timedelta(days=1)),
        (11, 4, "third body line", T0),
        (12, 0, "no markers here", T0),
        (12, 1, None, T0),
        (12, 2, "still body", T0),
    ]
    df = spark.createDataFrame(lines, BOOK_LINES)
    body = {(r["work_id"], r["line_no"]): r["text"] for r in books.read_text_corpus(df).collect()}
    assert body == {
        (11, 2): "first body line",
        (11, 3): "",
        (11, 4): "third body line, revised",
        (12, 0): "no markers here",
        (12, 2): "still body",
    }
    only_11 = books.read_text_corpus(df, ids=[11])
    assert only_11.select("work_id").distinct().count() == 1
    report = {r["work_id"]: r for r in books.boilerplate_report(df).collect()}
    assert (report[11]["start_line"], report[11]["end_line"], report[11]["kept_lines"], report[11]["dropped_lines"]) == (1, 5, 3, 4)
    assert (report[12]["start_line"], report[12]["end_line"], report[12]["dropped_lines"]) == (None, None, 1)
    latest = {(r["work_id"], r["line_no"]): r["versions"] for r in books.latest_lines(df).collect()}
    assert latest[(11, 4)] == 2


def test_latest_lines_tie_on_time_takes_greatest_text(spark):
    df = spark.createDataFrame(
        [(1, 1, "apple", T0), (1, 1, "banana", T0), (1, 1, None, T0)], BOOK_LINES
    )
    r = books.latest_lines(df).first()
    assert r["text"] == "banana" and r["versions"] == 3


SRT_1 = (
    "\ufeff1\r\n00:00:01,000 --> 00:00:02,000\r\n<i>Hello</i> there\r\nfriend\r\n\r\n"
    "2\r\n00:00:03,000 --> 00:00:04,000\r\n- Dash line\r\n\r\n"
    "3\r\nno time line here\r\n\r\n"
    "4\r\n00:00:05,000 --> 00:00:06,000\r\n\r\n"
    "5\r\n00:00:07,000 --> 00:00:08,500\r\n<font color=\"red\">Last</font> one"
)
SRT_10 = "1\n00:00:01,000 --> 00:00:02,000\nSeason ten line\n"


def test_subtitle_parsing(spark):
    files = landed(
        spark,
        [
            ("/landing/series/001%20My%20Show/Season%201/My%20Show%20S01E01.srt", SRT_1.encode("utf-8")),
            ("/landing/series/001%20My%20Show/Season%2010/My%20Show%20S10E02.SRT", SRT_10.encode("utf-8")),
            ("/landing/series/001%20My%20Show/Season%202/My%20Show%20S02E01.srt", b"1\n\xff\xfe bad bytes\n"),
            ("/landing/series/001%20My%20Show/notes.txt", b"not subtitles"),
        ],
    )
    cues = {(r["season_num"], r["cue_id"]): r for r in subtitles.read_subtitle_cues(files).collect()}
    assert set(cues) == {(1, 1), (1, 2), (1, 4), (1, 5), (10, 1)}
    assert cues[(1, 1)]["text"] == "Hello there friend"
    assert cues[(1, 2)]["text"] == "- Dash line"
    assert cues[(1, 4)]["text"] == ""
    assert cues[(1, 5)]["text"] == "Last one"
    assert cues[(1, 5)]["time_out"] == "00:00:08,500"
    assert cues[(10, 1)]["episode_num"] == 2
    assert {r["series"] for r in cues.values()} == {"001 My Show"}
    bad_files = [r["path"] for r in subtitles.undecodable_files(files).collect()]
    assert len(bad_files) == 1 and "Season%202" in bad_files[0]
    bad = [(r["cue_id"], r["reason"]) for r in subtitles.bad_cues(files).collect()]
    assert bad == [(3, "no time line")]


def make_docx(paragraphs_xml: str) -> bytes:
    body = (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
        '<w:document xmlns:w="http://schemas.openxmlformats.org/wordprocessingml/2006/main"><w:body>'
        + paragraphs_xml
        + "</w:body></w:document>"
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("word/document.xml", body)
    return buf.getvalue()


def test_docx_paragraphs_copies_and_bad_files(spark):
    good = make_docx(
        '<w:p><w:r><w:t xml:space="preserve">Split pa</w:t></w:r><w:r><w:t>ragraph  </w:t></w:r></w:p>'
        "<w:p/><w:p><w:r><w:t>   </w:t></w:r></w:p>"
        "<w:p><w:r><w:t>Café &amp; &lt;notes&gt;</w:t></w:r></w:p>"
    )
    no_part = io.BytesIO()
    with zipfile.ZipFile(no_part, "w") as z:
        z.writestr("other.xml", "<x/>")
    files = landed(
        spark,
        [
            ("/landing/docx/a/Book One.docx", good),
            ("/landing/docx/b/Book One (copy).docx", good),
            ("/landing/docx/a/broken.docx", good[:40]),
            ("/landing/docx/a/empty.docx", b""),
            ("/landing/docx/a/nopart.DOCX", no_part.getvalue()),
            ("/landing/docx/a/readme.txt", b"ignore me"),
        ],
    )
    paras = sorted((r["doc"], r["para_no"], r["text"]) for r in docx.read_docx_paragraphs(files).collect())
    assert paras == [
        ("Book One", 0, "Split paragraph"),
        ("Book One", 1, "Café & <notes>"),
        ("Book One (copy)", 0, "Split paragraph"),
        ("Book One (copy)", 1, "Café & <notes>"),
    ]
    bad = {r["path"].rsplit("/", 1)[-1] for r in docx.unreadable_docx(files).collect()}
    assert bad == {"broken.docx", "empty.docx", "nopart.DOCX"}
    kept = {r["path"] for r in docx.first_copies(files).collect()}
    assert "/landing/docx/a/Book One.docx" in kept and "/landing/docx/b/Book One (copy).docx" not in kept
    skipped = [(r["path"], r["kept_path"]) for r in docx.skipped_copies(files).collect()]
    assert skipped == [("/landing/docx/b/Book One (copy).docx", "/landing/docx/a/Book One.docx")]
    assert files.where(F.col("path").endswith(".txt")).count() == 1


def test_docx_damaged_packages_are_reported_not_raised():
    # Made-up damaged files: a deflate stream with flipped bytes, and broken XML.
    body = "<w:p><w:r><w:t>" + "word " * 2000 + "</w:t></w:r></w:p>"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", compression=zipfile.ZIP_DEFLATED) as z:
        z.writestr(
            "word/document.xml",
            '<w:document xmlns:w="http://schemas.openxmlformats.org/wordprocessingml/2006/main"><w:body>'
            + body
            + "</w:body></w:document>",
        )
    raw = bytearray(buf.getvalue())
    start = raw.index(b"word/document.xml") + len("word/document.xml") + 10
    for i in range(start, start + 40):
        raw[i] ^= 0xFF
    texts, error = docx._paragraphs(bytes(raw))
    assert texts == [] and error is not None
    bad_xml = make_docx("<w:p><w:r><w:t>unclosed</w:r></w:p>")
    assert docx._paragraphs(bad_xml) == ([], "malformed word/document.xml")


def test_docx_long_document_keeps_every_paragraph_in_order(spark):
    n = docx.OUTPUT_ROWS_PER_FRAME * 2 + 7
    long_doc = make_docx("".join(f"<w:p><w:r><w:t>p{i}</w:t></w:r></w:p>" for i in range(n)))
    files = landed(spark, [("/landing/docx/long.docx", long_doc), ("/landing/docx/short.docx", make_docx(
        "<w:p><w:r><w:t>only</w:t></w:r></w:p>"))])
    rows = docx.read_docx_paragraphs(files).where(F.col("doc") == "long").select("para_no", "text").collect()
    assert sorted((r["para_no"], r["text"]) for r in rows) == [(i, f"p{i}") for i in range(n)]
