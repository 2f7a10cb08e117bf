"""Removal of passages that repeat across documents.

Every window of a fixed number of words gets a Rabin-Karp hash.  Equal hashes
meet in one Spark partition, where the smallest document that has the window
is found; the same window in any later document is removed, and overlapping
windows merge into maximal intervals.

Documents are dealt into blocks of about ``BLOCK_BYTES``.  A block first settles
its own repeats and sends each distinct window once, so a passage that a third
of all documents share costs one entry for each block.  Entries travel as packed
arrays of about nine bytes a window, split by hash range; the answer is one bit
for each entry, in the order in which the sender has them.

There are as many hash ranges as blocks.  Where that would leave a message with few
windows, they travel in two steps: groups of blocks meet in wide ranges, settle
their repeats and send what is left to the narrow ones.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.tokens import group_starts, pack, text_bytes, unpack, window_hashes, word_hashes

BLOCK_BYTES = 16 * 1024 * 1024
#: Hash ranges to which a block sends directly; a message then still has hundreds of windows.
DIRECT_RANGES = 4096
_MESSAGE = "meeting long, sender long, n long, base long, low long, steps binary, keys binary"
_ANSWER = "sender long, meeting long, n long, later binary"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


class _Block:
    """The documents of one block in a fixed order, with their windows sorted by hash."""

    def __init__(self, table: pa.Table, width: int):
        rows = sorted(zip(table["_key"].to_pylist(), text_bytes(table["_text"]), range(table.num_rows)))
        self.rows = np.array([r[2] for r in rows], dtype=np.int64)
        self.texts = [r[1] for r in rows]
        self.words, self.offsets = word_hashes(self.texts)
        starts, hashes = window_hashes(self.words, self.offsets, width)
        order = np.argsort(hashes, kind="stable")
        self.starts, hashes = starts[order], hashes[order]
        first = group_starts(hashes)
        keys = np.repeat(np.array([r[0] for r in rows], dtype=np.int64), np.diff(self.offsets))[self.starts]
        self.group = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(hashes))))
        self.hashes = hashes[first]
        self.smallest = np.minimum.reduceat(keys, first) if len(first) else keys
        self.later = keys > self.smallest[self.group] if len(first) else np.zeros(0, dtype=bool)


def _edges(first: int, count: int, total: int) -> np.ndarray:
    """Smallest hashes of ``count`` ranges from number ``first`` on, of ``total`` equal ones."""
    return np.array([(i << 64) // total for i in range(first, first + count)], dtype=np.uint64)


def _messages(hashes: np.ndarray, smallest: np.ndarray, edges: np.ndarray, meetings: np.ndarray, sender: int) -> pa.Table:
    """Distinct windows in the order of their hashes and their smallest keys, one row for each range that has any."""
    cuts, rows = np.append(np.searchsorted(hashes, edges), len(hashes)), []
    for i in np.flatnonzero(np.diff(cuts)):
        own, keys = hashes[cuts[i]:cuts[i + 1]], smallest[cuts[i]:cuts[i + 1]]
        low = keys.min()
        rows.append((int(meetings[i]), sender, len(own), int(own[:1].view(np.int64)[0]), int(low),
                     pack(np.diff(own, prepend=own[:1])), pack((keys - low).view(np.uint64))))
    columns = list(zip(*rows)) or [[]] * 7
    return pa.table([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 5 + [pa.binary()] * 2)],
                    names=["meeting", "sender", "n", "base", "low", "steps", "keys"])


class _Meeting:
    """The windows that several senders have in one hash range, with the smallest key of each."""

    def __init__(self, table: pa.Table):
        self.rows = table.to_pylist()
        hashes = np.concatenate([np.cumsum(unpack(r["steps"], r["n"])) + np.array([r["base"]]).view(np.uint64) for r in self.rows])
        keys = np.concatenate([unpack(r["keys"], r["n"]).view(np.int64) + r["low"] for r in self.rows])
        order = np.argsort(hashes, kind="stable")
        first = group_starts(hashes[order])
        self.hashes, self.smallest = hashes[order][first], np.minimum.reduceat(keys[order], first)
        self.group = np.empty(len(keys), dtype=np.int64)
        self.group[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(keys))))
        self.later = keys > self.smallest[self.group]

    def answers(self, later: np.ndarray) -> pa.Table:
        """For each sender which of its windows an earlier document has."""
        ends = np.cumsum([r["n"] for r in self.rows])
        numbers = [pa.array([r[name] for r in self.rows], pa.int64()) for name in ("sender", "meeting", "n")]
        bits = [np.packbits(later[end - r["n"]:end]).tobytes() for r, end in zip(self.rows, ends)]
        return pa.table([*numbers, pa.array(bits, pa.binary())], names=["sender", "meeting", "n", "later"])


def _answered(answers: pa.Table) -> np.ndarray:
    """The answers to one sender, in the order of its windows."""
    bits = [np.unpackbits(np.frombuffer(a["later"], dtype=np.uint8), count=a["n"])
            for a in sorted(answers.to_pylist(), key=lambda a: a["meeting"])]
    return np.concatenate(bits).astype(bool) if bits else np.zeros(0, dtype=bool)


def _send(ranges: int, groups: int, width: int):
    """A block's windows; in each range, every group of blocks has a meeting of its own."""
    def send(table: pa.Table) -> pa.Table:
        block, number = _Block(table, width), table["_block"][0].as_py()
        meetings = np.arange(ranges) * groups + number % groups
        return _messages(block.hashes, block.smallest, _edges(0, ranges, ranges), meetings, number)

    return send


def _answer(table: pa.Table) -> pa.Table:
    met = _Meeting(table)
    return met.answers(met.later)


def _forward(ranges: int, groups: int):
    """The distinct windows of a meeting, sent on to the ``ranges`` narrow parts of its wide range."""
    def forward(table: pa.Table) -> pa.Table:
        met, number = _Meeting(table), table["meeting"][0].as_py()
        first = number // groups * ranges
        return _messages(met.hashes, met.smallest, _edges(first, ranges, ranges * ranges), first + np.arange(ranges), number)

    return forward


def _back(sent: pa.Table, answers: pa.Table) -> pa.Table:
    met = _Meeting(sent)
    return met.answers(met.later | _answered(answers)[met.group])


def _meet(dealt: DataFrame, blocks: int, width: int) -> DataFrame:
    """For each block which of its windows also start in a document with a smaller key."""
    if blocks <= DIRECT_RANGES:
        return (dealt.groupBy("_block").applyInArrow(_send(blocks, 1, width), _MESSAGE)
                .groupBy("meeting").applyInArrow(_answer, _ANSWER))
    ranges = groups = isqrt(blocks - 1) + 1
    sent = dealt.groupBy("_block").applyInArrow(_send(ranges, groups, width), _MESSAGE)
    answers = (sent.groupBy("meeting").applyInArrow(_forward(ranges, groups), _MESSAGE)
               .groupBy("meeting").applyInArrow(_answer, _ANSWER))
    return sent.groupBy("meeting").cogroup(answers.groupBy("sender")).applyInArrow(_back, _ANSWER)


def _remove(width: int):
    def remove(docs: pa.Table, answers: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return docs.select([]).append_column("_key", pa.array([], pa.int64()))
        block = _Block(docs, width)
        gone = block.starts[block.later | _answered(answers)[block.group]]
        cover = np.zeros(len(block.words) + width + 1, dtype=np.int64)
        np.add.at(cover, gone, 1)
        np.add.at(cover, gone + width, -1)
        removed = np.cumsum(cover)[:len(block.words)] > 0
        texts, spans, counts = [], [], []
        for text, a, b in zip(block.texts, block.offsets[:-1], block.offsets[1:]):
            words, own = text.split(), removed[a:b]
            edges = np.flatnonzero(np.diff(own.astype(np.int8), prepend=0, append=0)).tolist()
            cuts = [0, *edges, len(words)]
            texts.append(b" ".join(b" ".join(words[i:j]) for i, j in zip(cuts[::2], cuts[1::2]) if j > i))
            spans.append([{"start": i, "end": j} for i, j in zip(edges[::2], edges[1::2])])
            counts.append(int(own.sum()))
        rows = pa.array(block.rows)
        return pa.table({
            "_id": docs["_id"].take(rows), "n_words": pa.array(np.diff(block.offsets), pa.int64()),
            "n_removed": pa.array(counts, pa.int64()), "removed": pa.array(spans, _SPANS),
            "kept_text": pa.array(texts, pa.binary()).cast(pa.string())})

    return remove


def remove_repeated_passages(docs: DataFrame, width: int = 50, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Remove each word covered by a window that also starts in a document with a smaller id.

    Returns one row per input row: the id, ``n_words``, ``n_removed``,
    ``removed`` (maximal word intervals, end exclusive) and ``kept_text`` (the
    kept words joined by blanks).  Windows are judged on the input, not on what
    is left.  Null texts have no words; texts shorter than ``width`` lose
    nothing; a null id counts as larger than any other; rows that share an id
    remove nothing from each other.  Two different windows share a hash with
    probability 2**-64.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).cast("binary").alias("_text"))
    total = rows.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_BYTES))
    dealt = rows.select("*", F.coalesce("_id", F.lit(2**63 - 1)).alias("_key"),
                        F.pmod(F.xxhash64(F.coalesce("_id", F.xxhash64("_text"))), F.lit(blocks)).alias("_block"))
    answers = _meet(dealt, blocks, width)
    return dealt.groupBy("_block").cogroup(answers.groupBy("sender")).applyInArrow(
        _remove(width), "_id long, n_words long, n_removed long, removed array<struct<start:long,end:long>>, "
                        "kept_text string").withColumnRenamed("_id", id_col)


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words that repeat across ``documents``: words removed and a digest of what is kept."""
    kept = remove_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "removed")
