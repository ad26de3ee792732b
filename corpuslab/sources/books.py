"""Book lines: merge downloaded versions and cut licence boilerplate.

A downloaded book arrives as ``work_id, line_no, text, fetched_at`` rows. A
line can be fetched again later (a revision) and exact copies of a row can
repeat. The current version of a line is the one with the greatest
``fetched_at``; on a tie the greatest text wins, with null below every string.

Boilerplate sits outside a start marker line and an end marker line. Marker
positions are found from the few marker candidate lines, materialised as a
one-row-per-work table and broadcast back, so the lines are never regrouped
by work and no task ever holds a whole work (one anthology can hold a large
share of all lines).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslab.session import broadcast_if_small, cut_lineage

START_MARKER = "*** START OF"
END_MARKER = "*** END OF"

#: Lines of a work that are merged in one task, as a power of two.
STRETCH_BITS = 14

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def latest_lines(lines: DataFrame) -> DataFrame:
    """One current row per (work_id, line_no), with the number of versions seen.

    ``max(struct(fetched_at, text))`` orders by time and then by text, and a
    null text sorts below every string, so one hash aggregation (with a
    map-side partial step) picks the current version. Applying rows in any
    order or in any batches gives the same result.

    Stretches of a work's lines stay together, so a later count of its words
    finds most occurrences of a word in one task. A very large work still
    lies in many.
    """
    stretch = F.shiftright("line_no", STRETCH_BITS).alias("_stretch")
    dealt = lines.select("work_id", stretch, "line_no", "text", "fetched_at").repartition("work_id", "_stretch")
    best = F.max(F.struct(F.col("fetched_at"), F.col("text"))).alias("_best")
    versions = F.size(F.collect_set(F.struct(F.col("text"), F.col("fetched_at")))).cast("long")
    return (
        dealt.groupBy("work_id", "_stretch", "line_no")
        .agg(best, versions.alias("versions"))
        .select(
            "work_id",
            "line_no",
            F.col("_best.text").alias("text"),
            F.col("_best.fetched_at").alias("fetched_at"),
            "versions",
        )
    )


def strip_carriage_return(text):
    """Drop one trailing carriage return."""
    return F.when(text.endswith("\r"), text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)


def _starts_with_marker(text, marker: str):
    # Only as much of the text is folded as the marker is long.
    folded = F.translate(F.substring(F.ltrim(text), 1, len(marker)), _UPPER, _LOWER)
    return folded == marker.translate(str.maketrans(_UPPER, _LOWER))


def boilerplate_bounds(
    lines: DataFrame, start: str = START_MARKER, end: str = END_MARKER
) -> DataFrame:
    """Per work with a marker: ``start_line`` (S) and ``end_line`` (E).

    S is the smallest start line; E the smallest end line after S (or the
    smallest end line when there is no start line). Only marker lines take
    part, so the aggregation is tiny.
    """
    marked = lines.select(
        "work_id",
        "line_no",
        _starts_with_marker(F.col("text"), start).alias("_is_start"),
        _starts_with_marker(F.col("text"), end).alias("_is_end"),
    ).where(F.col("_is_start") | F.col("_is_end"))
    starts = marked.groupBy("work_id").agg(
        F.min(F.when(F.col("_is_start"), F.col("line_no"))).alias("start_line")
    )
    return (
        marked.join(starts, "work_id")
        .groupBy("work_id")
        .agg(
            F.first("start_line").alias("start_line"),
            F.min(
                F.when(
                    F.col("_is_end")
                    & (F.col("start_line").isNull() | (F.col("line_no") > F.col("start_line"))),
                    F.col("line_no"),
                )
            ).alias("end_line"),
        )
    )


def _inside(bounds_start, bounds_end):
    return (bounds_start.isNull() | (F.col("line_no") > bounds_start)) & (
        bounds_end.isNull() | (F.col("line_no") < bounds_end)
    )


# Bounds tables up to this many works are shipped to every task.
BROADCAST_BOUNDS_LIMIT = 5_000_000


def marker_bounds(
    lines: DataFrame, start: str = START_MARKER, end: str = END_MARKER
) -> DataFrame:
    """Boilerplate bounds per work, computed from marker candidates only.

    ``lines`` may hold several versions per line. Only (work, line) keys that
    ever carried a marker are merged to their current version, so the work is
    a small side computation. The result is materialised (one row per work
    with a marker) so its size is known before it is broadcast.
    """
    candidate = _starts_with_marker(F.col("text"), start) | _starts_with_marker(F.col("text"), end)
    # A few marker lines per work: shipped to every task so the line table
    # is filtered where it lies instead of being shuffled to find them.
    keys = broadcast_if_small(
        lines.where(candidate).select("work_id", "line_no").distinct(), BROADCAST_BOUNDS_LIMIT
    )
    versions = lines.join(keys, ["work_id", "line_no"], "left_semi")
    current = latest_lines(versions).select("work_id", "line_no", strip_carriage_return(F.col("text")).alias("text"))
    return cut_lineage(boilerplate_bounds(current, start, end))


def attach_bounds(current: DataFrame, bounds: DataFrame) -> DataFrame:
    """Left-join bounds on ``work_id`` without re-partitioning the lines by work.

    A broadcast keeps the lines in their (work, line) partitioning, so a very
    large work never lands in one task; above the size limit a shuffle join
    (with adaptive skew splitting) is used instead.
    """
    if bounds.count() <= BROADCAST_BOUNDS_LIMIT:
        bounds = F.broadcast(bounds)
    return current.join(bounds, "work_id", "left")


def body_lines(
    current: DataFrame,
    start: str = START_MARKER,
    end: str = END_MARKER,
    bounds: DataFrame | None = None,
) -> DataFrame:
    """Lines strictly between the markers of each work, without null text.

    ``current`` holds one row per work line (see :func:`latest_lines`). A
    missing start marker cuts nothing at the top, a missing end marker
    nothing at the bottom. Blank lines are kept.
    """
    if bounds is None:
        bounds = marker_bounds(current, start, end)
    # Cut before any text is cleaned, which is then done once for each line that stays.
    return (
        attach_bounds(current.select("work_id", "line_no", "text"), bounds)
        .where(_inside(F.col("start_line"), F.col("end_line")) & F.col("text").isNotNull())
        .select("work_id", "line_no", strip_carriage_return(F.col("text")).alias("text"))
    )


def read_text_corpus(
    lines: DataFrame,
    ids: Iterable[int] | None = None,
    start: str = START_MARKER,
    end: str = END_MARKER,
) -> DataFrame:
    """Body lines of the chosen works (all by default), one row per line."""
    if ids is not None:
        lines = lines.where(F.col("work_id").isin([int(i) for i in ids]))
    bounds = marker_bounds(lines, start, end)
    return body_lines(latest_lines(lines), start, end, bounds)


def boilerplate_report(
    lines: DataFrame, start: str = START_MARKER, end: str = END_MARKER
) -> DataFrame:
    """Per work: where boilerplate was cut and how many lines were kept or dropped."""
    bounds = marker_bounds(lines, start, end)
    current = latest_lines(lines).select(
        "work_id", "line_no", strip_carriage_return(F.col("text")).alias("text")
    )
    kept = _inside(F.col("start_line"), F.col("end_line")) & F.col("text").isNotNull()
    return (
        attach_bounds(current, bounds)
        .groupBy("work_id")
        .agg(
            F.first("start_line").alias("start_line"),
            F.first("end_line").alias("end_line"),
            F.count(F.when(kept, 1)).alias("kept_lines"),
            F.count("*").alias("_lines"),
        )
        .select(
            "work_id",
            "start_line",
            "end_line",
            "kept_lines",
            (F.col("_lines") - F.col("kept_lines")).alias("dropped_lines"),
        )
    )
