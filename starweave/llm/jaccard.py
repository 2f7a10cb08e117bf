"""Similarity join of documents on their word shingles with PartEnum signatures.

Two sets whose Jaccard similarity reaches the threshold differ in at most k
elements, where k follows from their sizes.  Sets are banded by size.  For each
band the element domain is cut into first-level partitions, so few that in one
of them the sets differ in at most one of its three second-level partitions;
the signatures of a set are all pairs of second-level partitions, so two linked
sets always share one.

Unrelated sets share signatures too, of partitions in which both have nothing or
one common line.  Sets that share a signature are therefore checked there: their
elements are counted in buckets, and the sum of the differences is at most the
number of elements in which they differ, so no link is lost.  Sets that pass
form candidate groups.  Each group is compared exactly, once per distinct set,
and only links that join its members are kept.
Groups too large for one task are cut into blocks and compared block against
block, and so are sets that share a popular signature.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.tokens import group_starts, mix, small_batches, text_bytes, window_hashes, word_hashes
from starweave.operators.graph import connected_components

FLUSH = 2_000_000
#: Elements that one comparison task holds; a small set counts as LEAST elements.
TASK_ELEMENTS, LEAST = 1 << 20, 512
#: Elements that more sets than this have are compared as matrix columns.
COMMON = 64
#: Signatures that one task sorts, and sets that it checks for one signature.
TASK_SIGNATURES, CROWD = 1 << 21, 1 << 10
#: Least number of buckets in which a set's elements are counted, and most elements that a bucket has on average.
BUCKETS, FILLED = 256, 8
_PAIR = "a long, b long"


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle, an empty one has none."""
    hashes, offsets = word_hashes(texts, lower=True)
    starts, shingles = window_hashes(hashes, offsets, words)
    cuts = np.searchsorted(starts, offsets)
    sets = [np.unique(shingles[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
    for i in np.flatnonzero((np.diff(offsets) > 0) & (np.diff(offsets) < words)):
        own = hashes[offsets[i]:offsets[i + 1]]
        sets[i] = window_hashes(own, np.array([0, len(own)]), len(own))[1]
    return sets


class PartEnum:
    """Signatures for sets of any size at a Jaccard threshold in percent."""

    def __init__(self, percent: int):
        self.percent = percent
        self.bands = [1]

    def _band(self, size: int) -> int:
        while self.bands[-1] <= size * 100 // self.percent + 1:
            self.bands.append(max(self.bands[-1] + 1, self.bands[-1] * 5 // 4 + 1))
        return int(np.searchsorted(self.bands, size, side="right")) - 1

    def signatures(self, elements: np.ndarray) -> np.ndarray:
        """Hashes of which one at least is shared with every set that is similar enough."""
        band, out = self._band(len(elements)), []
        while 100 * len(elements) >= self.percent * self.bands[band]:
            largest = self.bands[band + 1] - 1
            differ = 2 * largest * (100 - self.percent) // (100 + self.percent)
            firsts, seconds = (differ + 2) // 2, 3 if differ else 1
            cells = np.zeros(firsts * seconds, dtype=np.uint64)
            np.add.at(cells, (elements % np.uint64(len(cells))).astype(np.int64), elements)
            cells = cells.reshape(firsts, seconds)
            place = np.arange(firsts, dtype=np.uint64) + np.uint64(band << 32)
            for kind, chosen in enumerate(combinations(range(seconds), max(1, seconds - 1))):
                mixed = mix(place + np.uint64((kind + 1) << 48))
                for column in chosen:
                    mixed = mix(mixed + cells[:, column])
                out.append(mixed)
            band += 1
        return np.concatenate(out)


def _digest(elements: np.ndarray) -> bytes:
    return hashlib.blake2b(elements.tobytes(), digest_size=16).digest()


def bucket_counts(elements: np.ndarray) -> np.ndarray:
    """How many elements fall into each bucket, at most 255.

    Large sets have more buckets, each time twice as many: in full buckets the counts of
    unrelated sets are too much alike to tell them apart.
    """
    bits = (BUCKETS - 1).bit_length()
    while len(elements) > FILLED << bits:
        bits += 1
    places = (elements >> np.uint64(64 - bits)).astype(np.int64)
    return np.minimum(np.bincount(places, minlength=1 << bits), 255).astype(np.uint8)


def same_buckets(counts: list[bytes]) -> np.ndarray:
    """Bucket counts of several sets, one a row, added up to the number of buckets that the smallest has."""
    width = min(map(len, counts))
    if all(len(c) == width for c in counts):
        return np.frombuffer(b"".join(counts), dtype=np.uint8).reshape(-1, width)
    return np.stack([np.frombuffer(c, dtype=np.uint8).reshape(width, -1).sum(axis=1, dtype=np.int32) for c in counts])


def _profiles(words: int):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = shingle_sets(text_bytes(batch["_text"]), words)
            yield pa.RecordBatch.from_arrays([
                batch["_id"], pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_digest(s) if len(s) else None for s in sets], pa.binary()),
                pa.array([bucket_counts(s).tobytes() if len(s) else None for s in sets], pa.binary())],
                names=["_id", "n_shingles", "digest", "buckets"])

    return profile


def _name(digest: bytes) -> int:
    return int.from_bytes(digest[:8], "big", signed=True)


def _signature_rows(words: int, percent: int):
    """Rows (key, name): each signature of each set, equal sets of a task once."""
    def rows(keys: dict[int, np.ndarray]) -> pa.RecordBatch:
        names = np.repeat(np.array(list(keys), dtype=np.int64), [len(k) for k in keys.values()])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(list(keys.values())).view(np.int64)), pa.array(names)],
                                          names=["key", "name"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scheme, keys, held = PartEnum(percent), {}, 0
        for batch in small_batches(batches):
            batch = batch.filter(pa.compute.is_valid(batch["_id"]))
            for elements in shingle_sets(text_bytes(batch["_text"]), words):
                if len(elements) and (name := _name(_digest(elements))) not in keys:
                    keys[name] = scheme.signatures(elements)
                    held += len(keys[name])
                if held >= FLUSH:
                    yield rows(keys)
                    keys, held = {}, 0
        if keys:
            yield rows(keys)

    return run


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (meeting, name) of sets that share a signature; signatures that the same sets share are one meeting."""
    keys, names = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for batch in batches:
        keys.append(batch["key"].to_numpy())
        names.append(batch["name"].to_numpy())
    keys, names = np.concatenate(keys), np.concatenate(names)
    order = np.lexsort((names, keys))
    keys, names = keys[order], names[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (names[1:] != names[:-1])
    keys, names = keys[new], names[new]
    first = group_starts(keys)
    if len(first):
        counts = np.diff(np.append(first, len(keys)))
        meetings = np.add.reduceat(mix(names.view(np.uint64)), first)
        chosen = np.zeros(len(first), dtype=bool)
        chosen[np.unique(meetings, return_index=True)[1]] = True
        rows = np.repeat(chosen & (counts > 1), counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(meetings.view(np.int64), counts)[rows]), pa.array(names[rows])],
                                         names=["meeting", "name"])


def near_pairs(sizes: np.ndarray, buckets: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs that join all positions between which the bucket counts allow a link, directly or over others."""
    pairs, left = [], np.arange(len(sizes))
    while len(left) > 1:
        hub, left = left[0], left[1:]
        reached = [hub]
        while reached and len(left):
            one = reached.pop()
            differ = np.abs(buckets[left].astype(np.int32) - buckets[one]).sum(axis=1, dtype=np.int64)
            near = differ * (100 + percent) <= (sizes[left] + sizes[one]) * (100 - percent)
            pairs += [(hub, other) for other in left[near].tolist()]
            reached += left[near].tolist()
            left = left[~near]
    return pairs


def _near(percent: int):
    """Pairs of sets that meet and may link."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        meetings, names, sizes = (table[c].to_numpy() for c in ("meeting", "first_id", "n"))
        buckets = table["buckets"].to_pylist()
        order = np.argsort(meetings, kind="stable")
        first = group_starts(meetings[order])
        found = {(int(names[own[i]]), int(names[own[j]])) for own in np.split(order, first[1:])
                 for i, j in near_pairs(sizes[own], same_buckets([buckets[i] for i in own]), percent)}
        yield pa.RecordBatch.from_arrays([pa.array([p[0] for p in found], pa.int64()),
                                          pa.array([p[1] for p in found], pa.int64())], names=["a", "b"])

    return run


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest position that it can reach over links, all pairs compared."""
    count, sizes = len(sets), np.array([len(s) for s in sets])
    shared = np.zeros((count, count), dtype=np.float64)
    if count <= 8:
        for i, j in combinations(range(count), 2):
            if 100 * min(sizes[i], sizes[j]) >= percent * max(sizes[i], sizes[j]):
                shared[i, j] = shared[j, i] = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
    else:
        elements, owners = np.concatenate(sets), np.repeat(np.arange(count), sizes)
        order = np.argsort(elements, kind="stable")
        elements, owners = elements[order], owners[order]
        times = np.diff(np.append(group_starts(elements), len(elements)))
        each = np.repeat(times, times)
        few = (each > 1) & (each <= COMMON)
        rare, own = elements[few], owners[few]
        for step in range(1, COMMON):  # an element that few sets have: count its pairs
            same = rare[step:] == rare[:-step]
            if not same.any():
                break
            np.add.at(shared.reshape(-1), own[:-step][same] * count + own[step:][same], 1)
        shared += shared.T
        columns, own = np.repeat(np.cumsum(times > COMMON) - 1, times)[each > COMMON], owners[each > COMMON]
        width = 4096
        for low in range(0, int(columns[-1]) + 1 if len(columns) else 0, width):  # others: multiply matrices
            a, b = np.searchsorted(columns, [low, low + width])
            held = np.zeros((count, width), dtype=np.float32)
            held[own[a:b], columns[a:b] - low] = 1
            shared += held @ held.T
    links = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    np.fill_diagonal(links, True)
    labels = np.arange(count)
    while True:
        lower = np.where(links, labels[None, :], count).min(axis=1)
        if (lower == labels).all():
            return labels
        labels = lower


def _compare(words: int, percent: int):
    def compare(table: pa.Table) -> pa.Table:
        groups = defaultdict(dict)
        columns = [table[c].to_pylist() for c in ("component", "low", "high", "_id")]
        for place, elements in zip(zip(*columns), shingle_sets(text_bytes(table["_text"]), words)):
            if len(elements):
                groups[place[:3]][place[3], elements.tobytes()] = elements
        pairs = [(names[i][0], names[label][0]) for members in groups.values() for names in [list(members)]
                 for i, label in enumerate(linked(list(members.values()), percent)) if i != label]
        return pa.table({"a": pa.array([p[0] for p in pairs], pa.int64()),
                         "b": pa.array([p[1] for p in pairs], pa.int64())})

    return compare


def _dealt_by_blocks(rows: DataFrame, group: str, member: str) -> DataFrame:
    """Rows with large groups replaced by smaller ones in which every two members still meet."""
    crowded = rows.groupBy(group).agg(F.count("*").alias("_n")).where(F.col("_n") > CROWD).select(
        group, F.ceil(F.col("_n") / (CROWD // 2)).cast("int").alias("_blocks"))
    dealt = (rows.join(crowded, group, "left").withColumn("_own", F.pmod(F.xxhash64(member), "_blocks").cast("int"))
             .withColumn("_other", F.explode(F.when(F.col("_blocks").isNull(), F.array(F.lit(-1))).otherwise(
                 F.sequence(F.lit(0), F.col("_blocks") - 1))))
             .where("_blocks IS NULL OR _own <> _other"))
    pair = F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other"))
    return dealt.select(F.when(F.col("_blocks").isNull(), F.col(group)).otherwise(pair).alias(group), member)


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets link: 100 * intersection >= ``percent`` * union.

    Returns one row per input row: the id, ``n_shingles`` and ``component_id``,
    the smallest id reachable over links.  A to Z count as lower case.  A text
    with fewer than ``words`` words is one shingle; empty and null texts have no
    shingles and link with nothing, and so do rows without an id.  Every link
    between different sets is found; equal sets are compared once.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).cast("binary").alias("_text"))
    profiles = rows.mapInArrow(_profiles(words), "_id long, n_shingles long, digest binary, buckets binary").checkpoint()
    distinct = profiles.where("_id IS NOT NULL AND digest IS NOT NULL").groupBy("digest").agg(
        F.min("_id").alias("first_id"), F.max("n_shingles").alias("n"), F.first("buckets").alias("buckets")).checkpoint()
    cores = docs.sparkSession.sparkContext.defaultParallelism
    # A set has fewer signatures than elements, but for very small ones.
    most, counted = distinct.agg(F.coalesce(F.sum(F.col("n") + 10), F.lit(0)), F.coalesce(
        F.sum(F.col("n") * F.length("buckets")) / F.sum("n"), F.lit(0.0))).first()
    meetings = (rows.mapInArrow(_signature_rows(words, percent), "key long, name long")
                .repartition(max(cores, -(-most // TASK_SIGNATURES)), "key")
                .mapInArrow(_meet, "meeting long, name long").distinct().checkpoint())
    name = F.conv(F.hex(F.substring("digest", 1, 8)), 16, -10).cast("long")
    met = _dealt_by_blocks(meetings, "meeting", "name").join(distinct.withColumn("name", name), "name")
    candidates = (met.select("meeting", "first_id", "n", "buckets")
                  .repartition(max(cores, int(meetings.count() * max(1, counted / BUCKETS) / (TASK_SIGNATURES >> 4)) + 1), "meeting")
                  .mapInArrow(_near(percent), _PAIR))
    groups = connected_components(candidates)

    members = distinct.join(groups, distinct.first_id == groups.node).select(
        "first_id", "component", F.greatest("n", F.lit(LEAST)).alias("n")).checkpoint()
    sizes = members.groupBy("component").agg(F.count("*").alias("sets"), F.sum("n").alias("elements")).where("sets > 1")
    tasks = max(1, -(-(sizes.agg(F.sum("elements")).first()[0] or 0) // TASK_ELEMENTS))
    half = TASK_ELEMENTS // 2
    dealt = (members.join(sizes, "component")
             .withColumn("blocks", F.when(F.col("elements") <= TASK_ELEMENTS, 1)
                         .otherwise(F.ceil(F.col("elements") / half).cast("int")))
             .withColumn("block", F.pmod(F.xxhash64("first_id"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .where("blocks = 1 OR block <> other")
             .select("first_id", "component", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high"),
                     F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(tasks)))
                     .otherwise(F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")))
                     .alias("task")))
    links = (rows.join(dealt, rows._id == dealt.first_id).drop("first_id")
             .groupBy("task").applyInArrow(_compare(words, percent), _PAIR))
    final = connected_components(links)
    named = (distinct.join(final, distinct.first_id == final.node, "left")
             .select("digest", F.coalesce("component", "first_id").alias("found")))
    return (profiles.join(named, "digest", "left")
            .select(F.col("_id").alias(id_col), "n_shingles",
                    F.when(F.col("_id").isNotNull(), F.coalesce("found", "_id")).alias("component_id")))


def keep_representatives(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, without those that link to one with a smaller id.

    Rows with the same id and text count once.  Rows without an id, and empty
    and null texts under different ids, all stay.
    """
    groups = similar_documents(docs, words, percent, id_col, text_col)
    copies = groups.where(F.col("component_id") < F.col(id_col)).select(id_col).distinct()
    left = docs.join(copies, id_col, "left_anti").select(*docs.columns)
    repeated = docs.groupBy(id_col).agg(F.count("*").alias("n")).where("n > 1").select(id_col)
    if repeated.isEmpty():  # spares the texts a second pass
        return left
    once = left.join(repeated, id_col, "left_semi").select(*docs.columns).dropDuplicates([id_col, text_col])
    return left.join(repeated, id_col, "left_anti").select(*docs.columns).unionByName(once)


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of ``documents`` whose three-word shingles overlap by nine tenths or more."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"), words=3, percent=90)
