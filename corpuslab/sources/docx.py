"""Word (.docx) files to one row per non-empty paragraph.

A .docx file is a zip package whose ``word/document.xml`` holds the body.
Unzipping and XML parsing have no built-in Spark expression, so this is the
one reader that runs Python: ``mapInPandas`` over the file listing, one Arrow
batch of files at a time, with the standard library's ``zipfile`` and
``xml.etree``. Everything around it (filtering, naming, copy detection) is
built-in expressions.

File contents are read once: the parser also gives one row per file with its
digest and upload time, and copies are told from those small columns.
"""

from __future__ import annotations

import hashlib
import io
import sys
import zipfile
import zlib
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The parser runs on executors; ship its code with the task so executors
# need only the standard library and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

W_NS = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"
DOCUMENT_PART = "word/document.xml"

PARSED_SCHEMA = "path string, modified_us long, digest string, para_no long, text string, error string"


# Parsed rows are handed back to Spark in frames of at most this many rows.
OUTPUT_ROWS_PER_FRAME = 10_000


def _paragraphs(content: bytes):
    """Kept paragraph texts of one file, or an error reason: ``(texts, error)``.

    The document part is parsed as a stream straight from the zip member,
    and each paragraph element is released once its text is taken, so the
    memory held is one compressed file plus its texts, whatever the unzipped
    size. Paragraphs are in the order in which they begin; the text of one
    inside another (a text box) is given once, as its own paragraph.
    """
    if content is None or len(content) == 0:
        return [], "empty file"
    texts, open_places = [], []
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as package:
            if DOCUMENT_PART not in package.namelist():
                return [], "no word/document.xml"
            with package.open(DOCUMENT_PART) as part:
                for event, element in ElementTree.iterparse(part, events=("start", "end")):
                    if element.tag != f"{W_NS}p":
                        continue
                    if event == "start":
                        open_places.append(len(texts))
                        texts.append("")
                    else:
                        texts[open_places.pop()] = "".join(t.text or "" for t in element.iter(f"{W_NS}t")).strip()
                        element.clear()
    except (zipfile.BadZipFile, zlib.error, RuntimeError, EOFError, OSError, ValueError) as exc:  # RuntimeError: encrypted
        return [], f"not a readable zip: {type(exc).__name__}"
    except ElementTree.ParseError:
        return [], "malformed word/document.xml"
    return [t for t in texts if t], None


def _frame(rows):
    path, modified, digest, para_no, text, error = zip(*rows)
    return pd.DataFrame(
        {
            "path": pd.Series(path, dtype="object"),
            "modified_us": pd.Series(modified, dtype="Int64"),
            "digest": pd.Series(digest, dtype="object"),
            "para_no": pd.Series(para_no, dtype="Int64"),
            "text": pd.Series(text, dtype="object"),
            "error": pd.Series(error, dtype="object"),
        }
    )


def _parse_batches(batches):
    rows = []
    for pdf in batches:
        for path, modified, content in zip(pdf["path"], pdf["modified_us"], pdf["content"]):
            texts, error = _paragraphs(content)
            modified = None if pd.isna(modified) else int(modified)
            rows.append((path, modified, hashlib.sha256(content or b"").hexdigest(), None, None, error))
            rows.extend((path, modified, None, i, text, None) for i, text in enumerate(texts))
            if len(rows) >= OUTPUT_ROWS_PER_FRAME:
                yield _frame(rows)
                rows = []
    if rows:
        yield _frame(rows)


def docx_files(files: DataFrame) -> DataFrame:
    """Listing rows whose path ends in ``.docx`` (ASCII case ignored)."""
    return files.where(F.lower(F.col("path")).endswith(".docx"))


def doc_name(path):
    """The file name without its ``.docx`` ending."""
    return F.regexp_replace(F.element_at(F.split(path, "/"), -1), r"(?i)\.docx$", "")


def parse_docx(files: DataFrame) -> DataFrame:
    """``path, modified_at, digest, para_no, text, error`` of .docx files.

    Each file has one row without ``para_no`` that holds its content's digest
    and, if it can't be read, the ``error``; then a row for each paragraph.
    Store the result before reading it more than once.
    """
    landed = docx_files(files).select("path", F.unix_micros("modified_at").alias("modified_us"), "content")
    return landed.mapInPandas(_parse_batches, PARSED_SCHEMA).select(
        "path", F.timestamp_micros("modified_us").alias("modified_at"), "digest", "para_no", "text", "error"
    )


def parsed_files(parsed: DataFrame) -> DataFrame:
    """``path, modified_at, digest, error``: the parser's row for each file."""
    return parsed.where(F.col("para_no").isNull()).select("path", "modified_at", "digest", "error")


def parsed_paragraphs(parsed: DataFrame) -> DataFrame:
    """``path, doc, para_no, text, modified_at``: the parser's rows for paragraphs."""
    return parsed.where(F.col("para_no").isNotNull()).select(
        "path", doc_name(F.col("path")).alias("doc"), "para_no", "text", "modified_at"
    )


def unreadable(files: DataFrame) -> DataFrame:
    """``path, reason`` of parsed files that could not be read."""
    return files.where(F.col("error").isNotNull()).select("path", F.col("error").alias("reason"))


def read_docx_paragraphs(files: DataFrame) -> DataFrame:
    """``path, doc, para_no, text`` for every readable file, paragraphs in order."""
    return parsed_paragraphs(parse_docx(files)).drop("modified_at")


def unreadable_docx(files: DataFrame) -> DataFrame:
    """``path, reason`` for .docx files that cannot be read."""
    return unreadable(parsed_files(parse_docx(files)))


def _with_digest(files: DataFrame) -> DataFrame:
    if "digest" in files.columns:
        return files
    return docx_files(files).select("path", "modified_at", F.sha2("content", 256).alias("digest"))


def first_copies(files: DataFrame) -> DataFrame:
    """Files to keep: among byte-identical contents, the earliest upload (then smallest path).

    ``files`` are parsed or landed ones. Copies are grouped by a SHA-256 of
    the content; a hot group of copies is folded by a partial aggregation,
    never sent whole to one task.
    """
    keep = _with_digest(files).groupBy("digest").agg(F.min(F.struct("modified_at", "path")).alias("_first"))
    return keep.select(F.col("_first.path").alias("path"))


def skipped_copies(files: DataFrame) -> DataFrame:
    """``path, kept_path`` for files set aside as copies of an earlier upload."""
    tagged = _with_digest(files).select("path", "modified_at", "digest")
    first = tagged.groupBy("digest").agg(F.min(F.struct("modified_at", "path")).alias("_first"))
    return (
        tagged.join(first, "digest")
        .where(F.col("path") != F.col("_first.path"))
        .select("path", F.col("_first.path").alias("kept_path"))
    )
