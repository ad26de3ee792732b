"""Personal data: patterns propose spans, checksums confirm them, nearby words adjust a score.

Four kinds are found by form and checksum alone: e-mail addresses, IP
addresses, payment cards (Luhn) and international phone numbers. Two more need
evidence from around them: account numbers (IBAN, mod 97) and national phone
numbers, which are kept when their score reaches a threshold.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslab.llm.text import slices

#: Kinds in the order that breaks ties between spans with one start.
KINDS = ("email", "ip", "card", "phone", "iban", "local_phone")

#: What may stand before an address's ``@``, and the rest of the address.
MAILBOX = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
AT_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
#: Digits are taken whole or not at all, so a run that starts no match is read once.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
LOCAL_PHONE = re.compile(r"(?<![\w+.-])\(?0?[0-9]{2,4}\)?[ /-][0-9]{3,4}[ -]?[0-9]{3,4}(?![\w-])")

#: Words that speak for a kind when they stand within ``NEAR`` characters before or after a span.
CONTEXT = {
    "iban": re.compile(r"iban|account|bank|konto|compte|cuenta|transfer", re.I),
    "local_phone": re.compile(r"phone|\btel\b|\bcall\b|mobile|\bfax\b|telefon|téléphone|teléfono|handy", re.I),
}
NEAR = 40

#: Score of a span that passes its form, what a confirmed checksum and a context word add, and the score needed.
FORM, CHECKSUM, WORD, ENOUGH = 0.3, 0.5, 0.4, 0.6

_DIGITS = re.compile("[0-9]")
#: Letters as numbers from 10 for A.
_NUMBERS = {ord("A") + i: str(10 + i) for i in range(26)}
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def luhn(digits: list[int]) -> bool:
    return (sum(digits[-1::-2]) + sum(_DOUBLED[d] for d in digits[-2::-2])) % 10 == 0


def mod_97(code: str) -> bool:
    """Whether an account number's check digits are right."""
    code = code.replace(" ", "")
    return 15 <= len(code) <= 34 and int((code[4:] + code[:4]).translate(_NUMBERS)) % 97 == 1


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Where account numbers with right check digits start and end.

    A capital word or another number may follow in the same form, so the
    shorter ends at spaces are tried too, and the search goes on right behind
    a number, or inside a match that holds none from its start.
    """
    at = 0
    while m := IBAN.search(text, at):
        ends = [m.end(), *(m.start() + i for i in range(len(m[0]) - 1, 0, -1) if m[0][i] == " ")]
        end = next((e for e in ends if mod_97(text[m.start() : e])), None)
        if end:
            yield m.start(), end
        at = end or m.start() + 1


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    """Where e-mail addresses start and end.

    They are sought from their ``@`` backwards, so that long runs of letters
    without one cost no more than other text.
    """
    at = 0
    for m in AT_HOST.finditer(text):
        before = text[at : m.start()]
        size = len(before) - len(before.rstrip(MAILBOX))
        if size:
            yield m.start() - size, m.end()
        at = m.end() if size else m.start() + 1


def _is_ip(match: re.Match) -> bool:
    parts = (p.lstrip("0") for p in match[0].split("."))
    return all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def _is_card(match: re.Match) -> bool:
    if match.end() - match.start() > 37:  # 19 digits and 18 signs between them
        return False
    digits = [int(d) for d in _DIGITS.findall(match[0])]
    return 12 <= len(digits) <= 19 and luhn(digits)


def _is_phone(match: re.Match) -> bool:
    return 9 <= len(_DIGITS.findall(match[0])) <= 15


def find_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of all personal data in a text, by start and then by kind.

    Matches of one kind don't overlap; one that fails its check is dropped
    and, but for account numbers, not tried again from another place. Spans of the two kinds that need
    context don't overlap any other span. The time is in proportion to the
    text's length, whatever it holds.
    """
    found = []
    if "@" in text:
        found += [(start, 0, end) for start, end in _addresses(text)]
    if _DIGITS.search(text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if _is_ip(m)]
        found += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if _is_card(m)]
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if _is_phone(m)]
        taken = bytearray(len(text))
        for start, _, end in found:
            taken[start:end] = b"\1" * (end - start)
        for kind, spans in ((4, _accounts(text)), (5, (m.span() for m in LOCAL_PHONE.finditer(text)))):
            for start, end in spans:
                around = text[max(0, start - NEAR) : start] + " " + text[end : end + NEAR]
                score = FORM + CHECKSUM * (kind == 4) + WORD * bool(CONTEXT[KINDS[kind]].search(around))
                if score >= (ENOUGH if kind == 5 else CHECKSUM + FORM) and taken.find(1, start, end) < 0:
                    found.append((start, kind, end))
                    taken[start:end] = b"\1" * (end - start)
    return [(a, KINDS[kind], b) for a, kind, b in sorted(found)]


SPANS = "array<struct<kind:string,start:int,end:int>>"


def personal_data(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The spans of personal data in each text: ``spans`` has kind, start and end in code points, end exclusive.

    One row for each input row, repeated and null keys included. A null or
    empty text has no spans; a very long one is searched whole.
    """
    kind = docs.schema[key].dataType.simpleString()
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1):
            found = [[{"kind": k, "start": a, "end": b} for a, k, b in find_spans(t or "")] for t in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, spans)], ["key", "spans"])

    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(search, f"key {kind}, spans {SPANS}").withColumnRenamed("key", key)


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, *, text: str = "text", length: str = "n_chars") -> DataFrame:
    """The same rows and columns with every span replaced by its kind in brackets, as in ``[email]``.

    ``length``, where the table has it, becomes the new text's length. Null
    texts stay null. Overlapping spans are replaced as one, named by the first.
    """
    place, size = docs.columns.index(text), docs.columns.index(length) if length in docs.columns else None

    def clean(value: str | None) -> str | None:
        spans = find_spans(value) if value else []
        if not spans:
            return value
        out, at = [], 0
        for start, kind, end in spans:
            if start >= at:
                out += [value[at:start], f"[{kind}]"]
            at = max(at, end)
        return "".join(out) + value[at:]

    def change(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, place):
            new, columns = [clean(t) for t in part.column(place).to_pylist()], list(part.columns)
            columns[place] = pa.array(new, part.column(place).type)
            if size is not None:
                columns[size] = pa.array([None if t is None else len(t) for t in new]).cast(part.column(size).type)
            yield pa.RecordBatch.from_arrays(columns, schema=part.schema)

    return docs.mapInArrow(change, docs.schema)
