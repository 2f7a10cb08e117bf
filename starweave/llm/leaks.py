"""Finding benchmark items in documents despite small edits.

An edit changes at most as many runs of q words as a run has words.  A passage
within d edits of an item of n words therefore still has n - q + 1 - q * d of the
item's runs, close together.  Documents are searched for places with so many, with
q of three words where that leaves a run at least, and fewer otherwise, so no
passage within the allowed edits is missed.  Every match is verified with the
exact word edit distance.

The items are the query set: they go to all tasks in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.tokens import text_bytes, window_hashes, word_hashes

RUN_WORDS = (3, 2, 1)
BLOCK_ITEMS = 20_000
#: Words of whole texts that are searched at once.
SEARCHED = 1 << 18


class ItemIndex:
    """Word runs of a block of items, to find passages with at most 100 - ``percent`` edits for 100 words."""

    def __init__(self, ids: list[int], texts: list[bytes], percent: int):
        self.ids = ids
        self.words, self.offsets = word_hashes(texts, lower=True)
        sizes = np.diff(self.offsets)
        self.allowed = sizes * (100 - percent) // 100
        self.reach = sizes + self.allowed
        self.least = np.zeros(len(sizes), dtype=np.int64)
        self.tables = []
        for width in RUN_WORDS:
            left = sizes - width + 1 - width * self.allowed
            own = (self.least == 0) & (left > 0)
            self.least[own] = left[own]
            starts, runs = window_hashes(self.words, self.offsets, width)
            items = np.searchsorted(self.offsets, starts, "right") - 1
            runs, items = runs[own[items]], items[own[items]]
            order = np.lexsort((items, runs))
            runs, items = runs[order], items[order]
            new = np.ones(len(runs), dtype=bool)
            new[1:] = (runs[1:] != runs[:-1]) | (items[1:] != items[:-1])
            near = np.zeros(1 << 20, dtype=bool)
            near[runs >> np.uint64(44)] = True
            if len(runs):
                self.tables.append((width, runs[new], items[new], near))

    def places(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, first word, last word) of all places with enough of an item's runs."""
        for width, runs, items, near in self.tables:
            starts, hashes = window_hashes(words, offsets, width)
            hit = near[hashes >> np.uint64(44)]
            starts, hashes = starts[hit], hashes[hit]
            left = np.searchsorted(runs, hashes, "left")
            times = np.searchsorted(runs, hashes, "right") - left
            found = items[np.repeat(left - np.cumsum(times) + times, times) + np.arange(times.sum())]
            at = np.repeat(starts, times)
            order = np.lexsort((at, found))
            found, at = found[order], at[order]
            text = np.searchsorted(offsets, at, "right") - 1
            last = np.arange(len(at)) + self.least[found] - 1
            end = np.minimum(last, max(0, len(at) - 1))
            enough = np.flatnonzero((last < len(at)) & (found[end] == found) & (text[end] == text)
                                    & (at[end] - at <= self.reach[found] - width))
            if not len(enough):
                continue
            item, text, low, high = found[enough], text[enough], at[enough], at[end[enough]]
            new = np.flatnonzero((item[1:] != item[:-1]) | (text[1:] != text[:-1])
                                 | (low[1:] - low[:-1] > self.reach[item[1:]])) + 1
            first, final = np.append(0, new), np.append(new, len(item)) - 1
            yield from zip(text[first].tolist(), item[first].tolist(), low[first].tolist(), high[final].tolist())

    def leaks(self, texts: list[bytes]) -> Iterator[tuple[int, int, int, int]]:
        """(text number, item number, word near which it starts, edits) for each item in a text, at its best place."""
        words, offsets = word_hashes(texts, lower=True)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        text = 0
        while text < len(texts):
            after = max(text + 1, int(np.searchsorted(offsets, offsets[text] + SEARCHED, "right")) - 1)
            base = offsets[text]
            own, cuts = words[base:offsets[after]], offsets[text:after + 1] - base
            for number, item, first, last in self.places(own, cuts):
                sought, reach = self.words[self.offsets[item]:self.offsets[item + 1]], self.reach[item]
                low, high = max(cuts[number], first - reach), min(cuts[number + 1], last + reach)
                near = own[low:high]
                if np.isin(sought, near).sum() < len(sought) - self.allowed[item]:  # the others need an edit each
                    continue
                edits, end = fewest_edits(sought, near)
                if edits <= self.allowed[item]:
                    place = edits, int(max(0, low + end - len(sought) - cuts[number]))
                    best[text + number, item] = min(best.get((text + number, item), place), place)
            text = after
        for (text, item), (edits, start) in sorted(best.items()):
            yield text, item, start, edits


def fewest_edits(sought: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Smallest edit distance between ``sought`` and any run of ``words``, and where the first such run ends."""
    places = np.arange(len(words) + 1)
    row = np.zeros(len(words) + 1, dtype=np.int64)
    for word in sought:
        new = row + 1
        new[1:] = np.minimum(new[1:], row[:-1] + (words != word))
        row = np.minimum.accumulate(new - places) + places
    return int(row.min()), int(row.argmin())


def _indexes(items: DataFrame, id_col: str, text_col: str, percent: int) -> Iterator[ItemIndex]:
    items = items.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        rows = sorted({(r.id is None, r.id or 0, bytes(r.text or b"")) for r in rows})
        yield ItemIndex([None if none else name for none, name, _ in rows], [t for _, _, t in rows], percent)


def find_leaks(docs: DataFrame, items: DataFrame, percent: int = 80, id_col: str = "doc_id",
               text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Benchmark items that occur in documents with at most 100 - ``percent`` edits for 100 words.

    Returns (document id, item id, ``near_word``, ``edits``), one row for each
    document and item at its best place; none is missed.  A to Z count as lower
    case.  Items so short that less than one edit is allowed match word for word.
    Null and empty texts match nothing.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("binary").alias("_text"))
    kind = rows.schema["_id"].dataType.simpleString()

    def search(index: ItemIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(index.leaks(text_bytes(batch["_text"])))
                yield pa.RecordBatch.from_arrays([
                    batch["_id"].take(pa.array([f[0] for f in found], pa.int64())),
                    pa.array([index.ids[f[1]] for f in found], pa.int64()),
                    pa.array([f[2] for f in found], pa.int64()), pa.array([f[3] for f in found], pa.int64())],
                    names=["_id", "_item", "near_word", "edits"])
        return run

    found = [rows.mapInArrow(search(index), f"_id {kind}, _item long, near_word long, edits long")
             for index in _indexes(items, item_id_col, item_text_col, percent)]
    return reduce(DataFrame.unionAll, found).withColumnsRenamed({"_id": id_col, "_item": item_id_col})


def without_leaks(docs: DataFrame, items: DataFrame, percent: int = 80, text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The documents that contain no benchmark item, with all their columns; see ``find_leaks``."""
    def clean(index: ItemIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, dtype=bool)
                keep[[f[0] for f in index.leaks(text_bytes(batch[text_col].cast(pa.binary())))]] = False
                yield batch.filter(pa.array(keep))
        return run

    for index in _indexes(items, item_id_col, item_text_col, percent):
        docs = docs.mapInArrow(clean(index), docs.schema)
    return docs


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """``benchmark`` items found in ``documents``, whole or slightly edited."""
    return find_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
