"""Files of token ids: a corpus tokenised once, for training runs to read.

Ids are replaced by their frequency rank, as most tokens of a corpus are few
frequent ones, and a rank is stored in as few bytes as it needs. The numbers
of bytes, two bits for each id, stand apart from the ids' bytes. So a reader
looks up a control byte in a table of what four ids occupy, and unpacks whole
arrays at once.

A folder of token files holds two Parquet tables:

- ``ids``: the id of each rank (``rank``, ``id``);
- ``blocks``: the documents in ascending order of their keys. A row is a block
  of whole documents: ``file`` and ``start`` (the block's place: file number,
  and ids before it in that file), ``keys``, ``sizes`` (ids of each
  document), ``control`` and ``data``.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslab.llm.text import slices
from corpuslab.llm.tokens import _byte_letters, _once, _tokenizer
from corpuslab.session import cut_lineage

#: Ids in a block; a longer document has a block of its own.
BLOCK = 1 << 20

#: Bytes of text tokenised at a time; words that occur in them more than once are split and merged once.
AT_ONCE = 1 << 22

#: Which bytes of four 4-byte numbers are stored, for each control byte.
STORED = np.arange(4) <= (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3)[:, :, None]
STORED = STORED.reshape(256, 16)


def packed(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of 32-bit numbers."""
    padded = np.zeros(-(-len(numbers) // 4) * 4, "<u4")
    padded[: len(numbers)] = numbers
    sizes = sum((padded >= 1 << bits).astype(np.uint8) for bits in (8, 16, 24)).reshape(-1, 4)
    control = (sizes << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    return control.tobytes(), padded.view(np.uint8)[STORED[control].reshape(-1)].tobytes()


def unpacked(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The first ``n`` numbers that ``packed`` stored."""
    out = np.zeros(len(control) * 16, np.uint8)
    out[STORED[np.frombuffer(control, np.uint8)].reshape(-1)] = np.frombuffer(data, np.uint8)
    return out.view("<u4")[:n]


class WordIds:
    """Token ids of whole texts, for tokenizers of lower-cased words with an end-of-word mark.

    White space divides tokens, so each different word of a column is split and
    merged once. Words of Latin-1 characters are merged here, an end mark behind
    each part, which gives the full tokenizer's ids in a fraction of the time.
    Others go to the full tokenizer, and so do those that hold a special
    token's string.
    """

    #: The tokenizer's own split of lower-cased text, spelled out for Latin-1; here a new line divides words.
    SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-ÿ]+|[0-9²³¹¼-¾]|\n|[^\t-\r \x85\xa0a-zªµºß-öø-ÿ0-9²³¹¼-¾]+")
    MARK, WORD_END, OTHER = "\x00", "</w>", re.compile("[^\x01-\xff]")

    def __init__(self, definition: str):
        from tiktoken import Encoding

        self.definition, tokenizer, letters, ranks = definition, json.loads(definition), _byte_letters(), {}
        self.special = [t["content"] for t in tokenizer["added_tokens"]]
        for token, i in tokenizer["model"]["vocab"].items():
            word = token.removesuffix(self.WORD_END)
            ranks[bytes(map(letters.__getitem__, word)) + self.MARK.encode() * (word != token)] = i
        self.line = ranks[b"\n\x00"]
        self.encoding = Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})

    def _plain(self, text: str) -> bool:
        return not self.OTHER.search(text) and not any(s in text for s in self.special)

    def _latin(self, words: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words in ``words``, which a new line ends each, and how many each has."""
        parts = self.SPLIT.findall(words.lower())
        ids = self.encoding.encode_to_numpy(self.MARK.join([*parts, ""]), disallowed_special=())
        ends = np.flatnonzero(ids == self.line)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def _distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``words`` in a row, and how many each has."""
        listed = pa.ListArray.from_arrays([0, len(words)], words.view(pa.binary()))
        text = pc.binary_join(listed, b"\n")[0].as_py().decode("utf-8", "replace") + "\n" * (len(words) > 0)
        if self._plain(text):
            return self._latin(text)
        words = text.split("\n")[:-1]
        plain, library = list(map(self._plain, words)), _once(_tokenizer, self.definition)
        ids, sizes = self._latin("".join(w + "\n" for w, p in zip(words, plain) if p))
        merged = iter(np.split(ids, np.cumsum(sizes)))
        found = [next(merged) if p else np.array(library.encode(w, add_special_tokens=False).ids, np.uint32) for w, p in zip(words, plain)]
        return np.concatenate(found), np.array(list(map(len, found)))

    def __call__(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts``, each with ``end_id`` behind it, and where each text's begin in them."""
        words = pc.ascii_split_whitespace(texts.fill_null(""))
        coded = words.flatten().dictionary_encode()
        ids, sizes = self._distinct(coded.dictionary)
        ids, sizes = np.append(ids, end_id), np.append(sizes, 1)  # the end id is one more word, behind each text
        last = words.offsets.to_numpy() - words.offsets[0].as_py()
        which = np.insert(coded.indices.to_numpy(), last[1:], len(sizes) - 1)
        ends = np.cumsum(sizes[which])
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat((np.cumsum(sizes) - sizes)[which] - ends + sizes[which], sizes[which])
        return ids[at], np.append(0, ends[last[1:] + np.arange(len(texts))])


def _binary(numbers: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column with the bytes of the numbers between each two ``bounds``."""
    offsets = bounds.astype(np.int32) * np.int32(numbers.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(numbers)])


def _encoded(docs: DataFrame, definition: str, end_id: int, width: type, key: str, text: str) -> DataFrame:
    """``key, tie, ids``: each document's ids as bytes, the end id last. ``tie`` orders documents of one key."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids = _once(WordIds, definition)
        for part in slices(batches, 2, AT_ONCE):
            ids, bounds = to_ids(part.column(2), end_id)
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), _binary(ids.astype(width), bounds)], ["key", "tie", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    given = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("tie"), F.col(text).alias("text"))
    return given.mapInArrow(encode, f"key {kind}, tie long, ids binary")


def _id_counts(encoded: DataFrame, width: type, vocabulary: int) -> DataFrame:
    """``id, n`` for every id that occurs."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                n += np.bincount(np.frombuffer(ids.as_buffer(), width), minlength=vocabulary)
        seen = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(n[seen])], ["id", "n"])

    return encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def _files(spark: SparkSession, ids: int) -> int:
    """Into how many files ``ids`` go: each holds up to 2^27 ids, fewer while there are tasks to spare."""
    return 1 + max(ids >> 27, min(ids >> 22, 4 * spark.sparkContext.defaultParallelism))


def write_token_files(docs: DataFrame, definition: str, folder: str, *, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Store the ids of all texts, each with ``end_id`` behind it, in a new ``folder``.

    ``definition`` is a tokenizer as ``WordIds`` reads it. Documents stand in
    ascending order of ``key``, those without one first; documents with the
    same key are all kept, in an order that depends on their texts alone. A
    null text counts as empty and has only the end id. Long texts are stored
    whole; a task needs memory for the longest one. An empty table gives files
    without documents.
    """
    spark, kind = docs.sparkSession, docs.schema[key].dataType.simpleString()
    vocabulary = 1 + max(end_id, *json.loads(definition)["model"]["vocab"].values(), *(t["id"] for t in json.loads(definition)["added_tokens"]))
    width = np.uint16 if vocabulary <= 1 << 16 else np.uint32
    encoded = cut_lineage(_encoded(docs, definition, end_id, width, key, text))
    # At most one row for each token of the tokenizer, however large the corpus is.
    counts = sorted(_id_counts(encoded, width, vocabulary).collect(), key=lambda r: (-r["n"], r["id"]))
    ranks = np.zeros(vocabulary, np.uint32)
    ranks[[r["id"] for r in counts]] = np.arange(len(counts))
    ranked = spark.createDataFrame([(i, r["id"]) for i, r in enumerate(counts)], "rank int, id int")
    ranked.coalesce(1).write.parquet(f"{folder}/ids")

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, start = TaskContext.get().partitionId(), 0

        def block(keys: list[pa.Array], ids: list[np.ndarray]) -> pa.RecordBatch:
            sizes = pa.array([len(i) for i in ids], pa.int64())
            control, data = packed(ranks[np.concatenate(ids)])
            whole = lambda a: pa.ListArray.from_arrays(pa.array([0, len(a)], pa.int32()), a)
            columns = [pa.array([file]), pa.array([start]), whole(pa.concat_arrays(keys)), whole(sizes), pa.array([control]), pa.array([data])]
            return pa.RecordBatch.from_arrays(columns, ["file", "start", "keys", "sizes", "control", "data"])

        keys, ids, held = [], [], 0
        for batch in batches:
            for row, document in enumerate(batch.column(1)):
                own = np.frombuffer(document.as_buffer(), width)
                if held and held + len(own) > BLOCK:
                    yield block(keys, ids)
                    start, keys, ids, held = start + held, [], [], 0
                keys.append(batch.column(0).slice(row, 1))
                ids.append(own)
                held += len(own)
        if held:
            yield block(keys, ids)

    files = _files(spark, sum(r["n"] for r in counts))
    ordered = encoded.repartitionByRange(files, "key", "tie").sortWithinPartitions("key", "tie").select("key", "ids")
    schema = f"file long, start long, keys array<{kind}>, sizes array<long>, control binary, data binary"
    ordered.mapInArrow(pack, schema).write.parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``key, start, n_tokens, ids`` of every document in ``folder``.

    ``start`` is the number of ids of all documents before it, ``ids`` its own
    as little-endian 32-bit numbers.
    """
    blocks = spark.read.parquet(f"{folder}/blocks")
    # One row for each rank, so no more than the tokenizer has tokens.
    by_rank = np.array([r["id"] for r in spark.read.parquet(f"{folder}/ids").orderBy("rank").collect()], "<u4")
    # One row for each file.
    sizes = blocks.groupBy("file").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = F.sum("n").over(Window.orderBy("file")) - F.col("n")
    placed = blocks.join(F.broadcast(sizes.select("file", before.alias("before"))), "file")

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                start, keys, sizes, control, data = (c[i] for c in batch.columns)
                own = sizes.values.to_numpy()
                ids, bounds = by_rank[unpacked(control.as_py(), data.as_py(), own.sum())], np.append(0, np.cumsum(own))
                yield pa.RecordBatch.from_arrays([keys.values, pa.array(start.as_py() + bounds[:-1]), sizes.values, _binary(ids, bounds)], ["key", "start", "n_tokens", "ids"])

    kind = blocks.schema["keys"].dataType.elementType.simpleString()
    given = placed.select((F.col("before") + F.col("start")).alias("start"), "keys", "sizes", "control", "data")
    return given.mapInArrow(unpack, f"key {kind}, start long, n_tokens long, ids binary")
