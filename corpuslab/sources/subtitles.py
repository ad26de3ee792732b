"""SubRip (.srt) subtitle files to one row per cue.

Input is a file listing ``path, modified_at, length, content`` (as Spark's
``binaryFile`` source or a landing table returns it). Parsing uses only
built-in expressions: UTF-8 validation, BOM and CRLF cleanup, a split on
blank lines, and regex extraction of the cue parts, so files are spread over
tasks and no Python runs.

Paths look like ``…/<series folder>/Season%20<n>/<name>%20SxxEyy.srt``; the
folders are percent-encoded and are decoded before use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslab.functions.text import path_segment, percent_decode

TIME_LINE = r"^(\d{2}:\d{2}:\d{2},\d{3}) --> (\d{2}:\d{2}:\d{2},\d{3})$"
CUE_ID_LINE = r"^\d+$"

CUE_COLUMNS = ["path", "series", "season_num", "episode_num", "cue_id", "time_in", "time_out", "text"]


def subtitle_files(files: DataFrame) -> DataFrame:
    """Listing rows whose path ends in ``.srt`` (ASCII case ignored)."""
    return files.where(F.lower(F.col("path")).endswith(".srt"))


def _decoded(files: DataFrame) -> DataFrame:
    raw = F.col("content").cast("string")
    return subtitle_files(files).select(
        "path", raw.alias("_raw"), F.is_valid_utf8(raw).alias("_utf8")
    )


def _path_parts(path):
    series = percent_decode(path_segment(path, 3))
    season = percent_decode(path_segment(path, 2))
    name = percent_decode(path_segment(path, 1))
    return [
        series.alias("series"),
        F.regexp_extract(season, r"(\d+)\s*$", 1).try_cast("int").alias("season_num"),
        F.regexp_extract(name, r"(?i)S\d+E(\d+)", 1).try_cast("int").alias("episode_num"),
    ]


def cue_blocks(files: DataFrame) -> DataFrame:
    """Every blank-line separated block of every decodable subtitle file.

    Columns: ``path, series, season_num, episode_num, block_no, id_line,
    time_line, text, valid_id, valid_time``.
    """
    text = F.regexp_replace(F.regexp_replace(F.col("_raw"), "^\ufeff", ""), "\r\n", "\n")
    blocks = (
        _decoded(files)
        .where(F.col("_utf8"))
        .select("path", *_path_parts(F.col("path")), F.split(text, r"\n(?:[ \t]*\n)+").alias("_blocks"))
        .select("*", F.posexplode_outer("_blocks").alias("block_no", "_block"))
        .drop("_blocks")
        # Also drops the null row the outer generator gives a file with no blocks.
        .where(F.trim(F.col("_block")) != "")
    )
    lines = F.split(F.regexp_replace(F.col("_block"), r"^\n+|\n+$", ""), "\n")
    id_line = F.trim(lines[0])
    time_line = F.trim(F.get(lines, 1))
    body = F.slice(lines, 3, F.greatest(F.size(lines) - 2, F.lit(0)))
    joined = F.array_join(body, " ")
    cue_text = F.trim(F.regexp_replace(joined, r"<[^>]*>", ""))
    return blocks.select(
        "path",
        "series",
        "season_num",
        "episode_num",
        F.col("block_no").cast("long").alias("block_no"),
        id_line.alias("id_line"),
        time_line.alias("time_line"),
        cue_text.alias("text"),
        (id_line.rlike(CUE_ID_LINE) & id_line.try_cast("long").isNotNull()).alias("valid_id"),
        F.coalesce(time_line.rlike(TIME_LINE), F.lit(False)).alias("valid_time"),
    )


def read_subtitle_cues(files: DataFrame) -> DataFrame:
    """One row per cue with a valid id and time line, from decodable .srt files."""
    blocks = cue_blocks(files).where(F.col("valid_id") & F.col("valid_time"))
    return blocks.select(
        "path",
        "series",
        "season_num",
        "episode_num",
        F.col("id_line").try_cast("long").alias("cue_id"),
        F.regexp_extract("time_line", TIME_LINE, 1).alias("time_in"),
        F.regexp_extract("time_line", TIME_LINE, 2).alias("time_out"),
        "text",
    )


def undecodable_files(files: DataFrame) -> DataFrame:
    """``path, reason`` for .srt files whose bytes are not valid UTF-8."""
    return (
        _decoded(files)
        .where(~F.col("_utf8"))
        .select("path", F.lit("not valid UTF-8").alias("reason"))
    )


def bad_cues(files: DataFrame) -> DataFrame:
    """``path, block_no, cue_id, reason`` for blocks without a valid id or time line."""
    blocks = cue_blocks(files).where(~(F.col("valid_id") & F.col("valid_time")))
    return blocks.select(
        "path",
        "block_no",
        F.when(F.col("valid_id"), F.col("id_line").try_cast("long")).alias("cue_id"),
        F.when(~F.col("valid_time"), F.lit("no time line")).otherwise(F.lit("no cue id")).alias("reason"),
    )
