"""Find repeated fixed-length windows across a corpus without shuffling its texts.

Texts are written once as chunks, bucketed by chunk number. In each round every chunk sends
64-bit (or 32-bit) names of sequences it holds, packed into one array per bucket of names; a
bucket compares what all chunks sent and answers with one bit per name. Answers travel back by
chunk number, and as the chunk table is bucketed by it, only answers are shuffled.

Windows are first narrowed down: each window is represented by the smallest-named ``gram``
inside it, its anchor. Equal windows have equal anchors, and neighbouring windows share theirs,
so few names need comparing to rule out most of a corpus.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.session import materialize, work_path

CHUNK_BYTES = 2_000_000
_ODD = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)
_LAST = np.iinfo(np.int64).max


def _mix(x: np.ndarray) -> np.ndarray:
    x = x * _ODD
    x ^= x >> _HALF
    return x


def names(symbols: np.ndarray, length: int, known: int = 0) -> np.ndarray:
    """A name for the ``length`` symbols from each position on, by prefix doubling: the names of
    two neighbouring sequences make the name of one twice as long. The last ``length - 1``
    names are meaningless. With ``known``, ``symbols`` are already names of that length."""
    name, known = (symbols, known) if known else (_mix(symbols + np.uint64(1)), 1)
    while known < length:
        step = min(known, length - known)
        longer = name * _ODD
        longer[: len(name) - step] += name[step:]
        longer ^= longer >> _HALF
        name, known = longer, known + step
    return name


def _lowest(name: np.ndarray, width: int) -> np.ndarray:
    """Smallest of the ``width`` names from each position on."""
    low, known = name.copy(), 1
    while known < width:
        step = min(known, width - known)
        np.minimum(low[: len(low) - step], low[step:], out=low[: len(low) - step])
        known += step
    return low


# Positions named together: their arrays fit a core's cache.
_TILE = 1 << 15


class Windows:
    """The windows of one chunk: ``symbols`` of all texts in a row, ``sizes`` symbols each."""

    def __init__(self, ids: np.ndarray, symbols: np.ndarray, sizes: np.ndarray, length: int, gram: int):
        ends = np.cumsum(sizes)
        counts = np.maximum(sizes - length + 1, 0)
        full = np.nonzero(counts)[0]
        #: Name of the window that starts at each symbol.
        self.name_at = np.empty(len(symbols), np.uint64)
        anchor = np.empty(len(symbols), np.uint64)
        for lo in range(0, len(symbols), _TILE):
            tile = symbols[lo : lo + _TILE + length - 1].astype(np.uint64)
            grams = names(tile, gram)
            self.name_at[lo : lo + _TILE] = names(grams, length, gram)[:_TILE]
            anchor[lo : lo + _TILE] = _lowest(grams, length - gram + 1)[:_TILE]
        # Windows that would run over the end of their text belong to no run.
        change = np.ones(len(symbols) + 1, bool)
        change[1:-1] = anchor[1:] != anchor[:-1]
        begin = (ends - sizes)[full]
        change[begin] = change[begin + counts[full]] = True
        edge = np.nonzero(change)[0]
        text = np.searchsorted(ends, edge[:-1], side="right")
        inside = edge[:-1] < (ends - sizes + counts)[text] if len(ids) else np.zeros(0, bool)
        #: Runs of neighbouring windows with one anchor: first symbol, number of windows.
        self.run_at = edge[:-1][inside]
        self.run_size = np.diff(edge)[inside]
        self.run_anchor = anchor[self.run_at]
        last = self.run_at + self.run_size - 1
        self.run_name = _mix(_mix(self.name_at[self.run_at]) + self.name_at[last]) + self.run_size.astype(np.uint64)
        self.run_doc = ids[text[inside]]

    def members(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First symbols of all windows of the given runs, and the ids of their documents."""
        size = self.run_size[runs]
        at = np.repeat(self.run_at[runs] - np.cumsum(size) + size, size) + np.arange(size.sum())
        return at, np.repeat(self.run_doc[runs], size)


class Question:
    """Distinct names sent by a chunk, with the smallest document id that holds each."""

    def __init__(self, keys: np.ndarray, docs: np.ndarray):
        in_order = bool((docs[1:] >= docs[:-1]).all())
        order = np.argsort(keys, kind="stable") if in_order else np.lexsort((docs, keys))
        ordered = keys[order]
        new = np.ones(len(keys), bool)
        new[1:] = ordered[1:] != ordered[:-1]
        self.keys, self.docs = ordered[new], docs[order[new]]
        self.group = np.empty(len(keys), np.int64)
        self.group[order] = np.cumsum(new) - 1
        self.own_docs = docs

    def repeated(self, elsewhere: np.ndarray) -> np.ndarray:
        """Per sent item: another chunk has its name, or this one has it twice."""
        return (elsewhere | (np.bincount(self.group, minlength=len(self.keys)) > 1))[self.group]

    def earlier(self, elsewhere: np.ndarray) -> np.ndarray:
        """Per sent item: a document with a smaller id has its name."""
        return elsewhere[self.group] | (self.own_docs > self.docs[self.group])


def chunk_table(docs: DataFrame) -> DataFrame:
    """(chunk, ids, sizes, texts): the texts of ``docs`` in chunks of about ``CHUNK_BYTES``; a NULL id
    sorts last and a NULL text is empty. :func:`read_chunks` gives the texts back.

    A chunk's texts are one compressed value: writing by bucket sorts the chunks, and every
    task of an executor holds its part of them in the same heap.
    """

    def pack(batches):
        ids, texts, held = [], [], 0

        def chunk() -> pa.RecordBatch:
            columns = [pa.array([x], pa.list_(pa.int64())) for x in (ids, [len(t) for t in texts])]
            packed = pa.compress(b"".join(texts), codec="zstd", asbytes=True)
            return pa.RecordBatch.from_arrays([*columns, pa.array([packed], pa.binary())], ["ids", "sizes", "texts"])

        for batch in batches:
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids.append(i)
                texts.append(text or b"")
                held += len(texts[-1]) + 8
                if held >= CHUNK_BYTES:
                    yield chunk()
                    ids, texts, held = [], [], 0
        if ids:
            yield chunk()

    spark = docs.sparkSession
    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    packed = columns.mapInArrow(pack, "ids array<long>, sizes array<long>, texts binary")
    numbered = packed.withColumn("chunk", F.monotonically_increasing_id())
    name = f"text_chunks_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = numbered.write.bucketBy(buckets, "chunk").option("compression", "uncompressed")
    writer.option("path", work_path(spark, "text_chunks")).saveAsTable(name)
    return spark.table(name)


def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of a chunk table, each with ``texts`` as a list."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            ends = np.cumsum(row["sizes"]).tolist()
            joined = pa.decompress(row["texts"], decompressed_size=ends[-1], codec="zstd", asbytes=True)
            yield row | {"texts": [joined[end - size : end] for size, end in zip(row["sizes"], ends)]}


def chunk_ids(ids: list[int | None]) -> np.ndarray:
    return np.array([_LAST if i is None else i for i in ids], np.int64)


def with_answers(chunks: DataFrame, answers: list[DataFrame]) -> DataFrame:
    """``chunks`` plus ``answers``: what each round replied to the chunk."""
    if not answers:
        return chunks.withColumn("answers", F.array().cast("array<struct<round:int,bucket:int,bits:binary>>"))
    sent = [a.select("chunk", F.struct(F.lit(i).alias("round"), "bucket", "bits").alias("a")) for i, a in enumerate(answers)]
    every = sent[0]
    for more in sent[1:]:
        every = every.unionByName(more)
    grouped = every.groupBy("chunk").agg(F.collect_list("a").alias("answers"))
    return chunks.join(grouped.hint("shuffle_hash"), "chunk", "left")


def read_answers(answers: list[dict] | None, round_number: int, question: Question, buckets: int) -> np.ndarray:
    """One boolean per distinct name of ``question``."""
    out = np.zeros(len(question.keys), bool)
    bucket = question.keys % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    starts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
    for a in answers or []:
        if a["round"] == round_number:
            own = order[starts[a["bucket"]] : starts[a["bucket"] + 1]]
            out[own] = np.unpackbits(np.frombuffer(a["bits"], np.uint8), count=len(own)).astype(bool)
    return out


def ask(chunks: DataFrame, question: Callable, buckets: int, exact: bool) -> DataFrame:
    """One round: (chunk, bucket, bits), a bit for each name of ``question(ids, texts, answers)``.

    ``exact`` compares whole names and says whether another chunk has the name in a document
    with a smaller id. Otherwise 32 bits of each name are compared, and the bit says whether
    another chunk may have it at all.
    """

    def send(batches):
        for row in read_chunks(batches):
            asked = question(row["ids"], row["texts"], row["answers"])
            bucket = asked.keys % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            starts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
            keys = asked.keys[order]
            keys = keys if exact else (keys // np.uint64(buckets)).astype(np.uint32)
            docs = asked.docs[order]
            filled = np.nonzero(np.diff(starts))[0]
            parts = [slice(starts[b], starts[b + 1]) for b in filled]
            yield pa.RecordBatch.from_pydict(
                {
                    "chunk": pa.array([row["chunk"]] * len(filled), pa.int64()),
                    "bucket": pa.array(filled, pa.int32()),
                    "names": pa.array([keys[p].tobytes() for p in parts], pa.binary()),
                    "docs": pa.array([docs[p].tobytes() if exact else b"" for p in parts], pa.binary()),
                }
            )

    def compare(table: pa.Table) -> pa.Table:
        kind = np.uint64 if exact else np.uint32
        sent = [np.frombuffer(x, kind) for x in table.column("names").to_pylist()]
        keys, sizes = np.concatenate(sent), [len(x) for x in sent]
        if exact:
            docs = np.concatenate([np.frombuffer(x, np.int64) for x in table.column("docs").to_pylist()])
            order = np.lexsort((docs, keys))
        else:
            order = np.argsort(keys, kind="stable")
        new = np.ones(len(keys), bool)
        new[1:] = keys[order][1:] != keys[order][:-1]
        group = np.cumsum(new) - 1
        found = docs[order] > docs[order][new][group] if exact else np.bincount(group)[group] > 1
        bits = np.empty(len(keys), bool)
        bits[order] = found
        answers = [np.packbits(x).tobytes() for x in np.split(bits, np.cumsum(sizes)[:-1])]
        return pa.table({"chunk": table.column("chunk"), "bucket": table.column("bucket"), "bits": pa.array(answers, pa.binary())})

    sent = chunks.select("chunk", "ids", "sizes", "texts", "answers").mapInArrow(send, "chunk long, bucket int, names binary, docs binary")
    replies = sent.groupBy("bucket").applyInArrow(compare, "chunk long, bucket int, bits binary")
    return materialize(replies, chunks.sparkSession, "window_answers")


def bucket_count(chunks: DataFrame) -> int:
    """Buckets that keep the names compared together to a few million."""
    return max(8, chunks.count() // 4)


def covered(size: int, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of ``size`` symbols lie in a window that begins at one of ``starts``."""
    edge = np.zeros(size + 1, np.int64)
    edge[starts] += 1
    edge[starts + length] -= 1
    return np.cumsum(edge)[:-1] > 0
