"""A class-based bigram language model over whole corpora.

Words are grouped into classes by the exchange algorithm: each word moves to the
class that makes its neighbours most likely.  The model scores a word as the
probability of its class after the word before it, times the word's share of its
class, both smoothed.

The neighbours that count are the nearest frequent words, those with ``1 / SYMBOLS``
of all tokens or more; a context is the class of one and whether others lie
between.  Frequent words, of which there are ``SYMBOLS`` at most at any corpus size,
are exchanged in rounds.  After that a rare word's neighbours no longer change, so one exchange puts
each of them, too, into its best class: Spark brings all uses of a word together
and sums how well each class fits.

Counts and classes of the commonest words travel to all tasks (``FREQUENT`` words at
most); those of all others meet the documents in a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.tokens import group_starts, mix, text_bytes, word_hashes

SYMBOLS, FREQUENT = 20_000, 1_000_000
#: The end of a text, as a word.
END = np.uint64(0xE0D0000)
FLUSH = 4_000_000
#: Uses of rare words that one task brings together.
TASK_USES = 1 << 22
#: Uses whose fit with every class is held at once.
STEP = 1 << 14


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word keys of all texts, each text followed by its end, and offsets."""
    words, offsets = word_hashes(texts, lower=True)
    ends = np.cumsum(np.diff(offsets) + 1)
    out = np.full(len(words) + len(texts), END, dtype=np.uint64)
    inside = np.ones(len(out), dtype=bool)
    inside[ends - 1] = False
    out[inside] = words
    return out, np.concatenate([[0], ends])


def _counted(values: Iterator[np.ndarray], names: list[str], split) -> Iterator[pa.RecordBatch]:
    """Distinct values with their counts, combined over millions of them; ``split`` makes the columns."""
    held, size = [], 0

    def flush() -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([*map(pa.array, split(found)), pa.array(counts)], names=[*names, "n"])

    for own in values:
        held.append(own)
        size += len(own)
        if size >= FLUSH:
            yield flush()
            held, size = [], 0
    if held:
        yield flush()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _counted((tokens(text_bytes(batch["_text"]))[0] for batch in batches), ["word"],
                        lambda words: [words.view(np.int64)])


class Lookup:
    """Values of known words by key; others get a default."""

    def __init__(self, words: np.ndarray, values: np.ndarray, other):
        order = np.argsort(words)
        self.words, self.values, self.other = words[order], values[order], other

    def of(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.full(len(keys), self.other)
        place = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
        return np.where(self.words[place] == keys, self.values[place], self.other)


def _each(lookup: Lookup, keys: np.ndarray) -> np.ndarray:
    words, place = np.unique(keys, return_inverse=True)
    return lookup.of(words)[place]


def _before(own: np.ndarray, end: int) -> np.ndarray:
    """For each token the last frequent one before it, times two, plus one if others lie between.

    ``own`` holds numbers of frequent words and -1 for others.  Before the first
    token of a batch stands an end, as before every text.
    """
    at = np.arange(len(own))
    last = np.append(-1, np.maximum.accumulate(np.where(own >= 0, at, -1))[:-1])
    return np.where(last >= 0, own[last], max(0, end)) * 2 + (last != at - 1)


def _count_pairs(units: Lookup):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(units.words)

        def pairs(batch: pa.RecordBatch) -> np.ndarray:
            own = _each(units, tokens(text_bytes(batch["_text"]))[0])
            return (_before(own, units.of(np.array([END]))[0]) * count + own)[own >= 0]
        yield from _counted(map(pairs, batches), ["before", "after"], lambda found: [found // count, found % count])
    return run


def _exchange(pairs: DataFrame, units: int, classes: int, rounds: int) -> np.ndarray:
    """The class of every frequent word: words move, half of them in each round, to the class that fits best.

    Spark sums the pair counts by unit and neighbour's context; what returns to the
    driver has 4 x units x classes cells at most, whatever the corpus.
    """
    of = np.random.default_rng(3).integers(0, classes, units)
    schema = "unit long, side int, context int, n long"

    def by_context(labels: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((units, 2, 2 * classes), dtype=np.int64)
            for batch in batches:
                before, after, n = (batch[c].to_numpy() for c in ("before", "after", "n"))
                np.add.at(total, (after, 0, labels[before // 2] * 2 + before % 2), n)
                np.add.at(total, (before // 2, 1, labels[after] * 2 + before % 2), n)
            unit, side, context = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([
                pa.array(unit), pa.array(side, pa.int32()), pa.array(context, pa.int32()),
                pa.array(total[unit, side, context])], names=["unit", "side", "context", "n"])
        return run

    for turn in range(rounds if units else 0):
        found = pairs.mapInArrow(by_context(of), schema).groupBy("unit", "side", "context").agg(F.sum("n").alias("n"))
        rows = found.toArrow()
        context = np.zeros((units, 2, 2 * classes))
        context[tuple(rows[c].to_numpy() for c in ("unit", "side", "context"))] = rows["n"].to_numpy()
        joint = np.zeros((2 * classes, classes))
        np.add.at(joint.T, of, context[:, 0])
        best = (context[:, 0] @ _fit(joint) + context[:, 1] @ _turned(_fit(joint))).argmax(axis=1)
        moves = (np.arange(units) % 2 == turn % 2) | (turn == 0)
        of = np.where(moves & (context.sum((1, 2)) > 0), best, of)
    return of


def _fit(joint: np.ndarray) -> np.ndarray:
    """How much likelier each class (column) is after each context (row) than by chance, as a logarithm."""
    joint = joint + 0.1
    return np.log(joint * joint.sum() / joint.sum(0) / joint.sum(1)[:, None])


def _turned(fit: np.ndarray) -> np.ndarray:
    """The same for a class (column) before each context (row)."""
    classes = fit.shape[1]
    return fit.reshape(classes, 2, classes).transpose(2, 1, 0).reshape(2 * classes, classes)


def _rare_uses(frequent: Lookup, classes: int):
    """Uses of rare words (word, place, n): the contexts before and after, as one number, with how often they occur."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, held, size = frequent.of(np.array([END]))[0], [], 0

        def flush() -> pa.RecordBatch:
            words, places = (np.concatenate(column) for column in zip(*held))
            _, at, counts = np.unique(mix(words) + places.astype(np.uint64), return_index=True, return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(words[at].view(np.int64)), pa.array(places[at], pa.int32()),
                                               pa.array(counts, pa.int32())], names=["word", "place", "n"])

        for batch in batches:
            keys, _ = tokens(text_bytes(batch["_text"]))
            own = _each(frequent, keys)
            places = (_before(own, end) * 2 * classes + _before(own[::-1], end)[::-1])[own < 0]
            held.append((keys[own < 0], places))
            size += len(places)
            if size >= FLUSH:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()
    return run


def _classify(fit: np.ndarray):
    """The best class for each rare word, with its uses; rows without a word count a class after each context."""
    many, classes = fit.shape
    before, after = fit.astype(np.float32), _turned(fit).astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [[batch[c].to_numpy() for c in ("word", "place", "n")] for batch in batches if batch.num_rows]
        if not held:
            return
        words, places, uses = (np.concatenate(column) for column in zip(*held))
        order = np.argsort(words, kind="stable")
        words, places, uses = words[order], places[order], uses[order]
        first = group_starts(words)
        ends = np.append(first[1:], len(words))
        label, low = np.zeros(len(first), dtype=np.int64), 0
        while low < len(first):  # some thousands of uses at once
            high = max(low + 1, int(np.searchsorted(ends, first[low] + STEP, "right")))
            own, times, starts = places[first[low]:ends[high - 1]], uses[first[low]:ends[high - 1]], first[low:high] - first[low]
            if len(own) > STEP:  # one word: add up its uses in the same place
                sums = np.bincount(own, weights=times, minlength=many * many)
                own = np.flatnonzero(sums)
                times = sums[own]
            gain = before[own // many]
            gain += after[own % many]
            gain *= times[:, None].astype(np.float32)
            label[low:high] = np.add.reduceat(gain, starts, axis=0).argmax(axis=1)
            low = high
        follow = np.bincount(places // many * classes + np.repeat(label, ends - first), weights=uses, minlength=many * classes)
        counts = np.add.reduceat(uses.astype(np.int64), first)
        yield pa.RecordBatch.from_arrays([pa.array(words[first]), pa.array(label), pa.array(counts)], names=["word", "class", "n"])
        own = np.flatnonzero(follow)
        yield pa.RecordBatch.from_arrays([pa.nulls(len(own), pa.int64()), pa.array(own), pa.array(follow[own].astype(np.int64))],
                                         names=["word", "class", "n"])
    return run


def _score(frequent: Lookup, known: Lookup, counts: np.ndarray, labels: np.ndarray, follow: np.ndarray, emit: np.ndarray):
    """Rows for documents, with sums over their known words, and for other words, to be looked up.

    ``known`` gives a word's position in ``counts`` and ``labels``; ``follow``: log10
    probabilities of a class (column) after a context (row); ``emit``: log10 of what
    the counts of a class's words are divided by.
    """
    logs = np.log10(counts + 1)
    names = ["word", "_row", "_id", "n_tokens", "n_known", "logs", "model", "context", "times"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, offsets = tokens(text_bytes(batch["_text"]))
            if not len(keys):
                continue
            before = _before(_each(frequent, keys), frequent.of(np.array([END]))[0])
            at = _each(known, keys)
            here = at >= 0
            log, model = np.zeros(len(keys)), np.zeros(len(keys))
            log[here] = logs[at[here]]
            model[here] = follow[before[here], labels[at[here]]] - emit[labels[at[here]]]
            first, n = offsets[:-1], batch.num_rows
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(n) * 0x9E3779B1), batch["_row"], batch["_id"], pa.array(np.diff(offsets)),
                pa.array(np.add.reduceat(here.astype(np.int64), first)), pa.array(np.add.reduceat(log, first)),
                pa.array(np.add.reduceat(model, first)), pa.nulls(n, pa.int32()), pa.array(np.zeros(n, dtype=np.int64))], names=names)
            if here.all():
                continue
            rows = np.repeat(np.arange(n), np.diff(offsets))[~here]
            words, place = np.unique(keys[~here], return_inverse=True)
            uses, times = np.unique((rows * len(words) + place) * len(follow) + before[~here], return_counts=True)
            zero, zeros = pa.array(np.zeros(len(uses))), pa.array(np.zeros(len(uses), dtype=np.int64))
            yield pa.RecordBatch.from_arrays([
                pa.array(words[uses // len(follow) % len(words)].view(np.int64)),
                batch["_row"].take(pa.array(uses // len(follow) // len(words))), pa.nulls(len(uses), batch["_id"].type),
                zeros, zeros, zero, zero, pa.array(uses % len(follow), pa.int32()), pa.array(times)], names=names)

    return run


def score_documents(docs: DataFrame, training: DataFrame, classes: int = 48, rounds: int = 8,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text with a class-based model and with word frequencies, both learned from ``training``.

    Returns one row for each input row: the id, ``n_tokens`` (words and one end
    for each text), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by add-one word frequencies), ``score``
    (log10 probability by the class model) and ``perplexity`` (of the class
    model, for each token).  A to Z count as lower case; null texts are empty and
    have an end only.  Without training rows all words are unknown.
    """
    def rows(frame: DataFrame) -> DataFrame:
        return frame.select(F.col(text_col).cast("binary").alias("_text"))

    vocabulary = (rows(training).mapInArrow(_count_words, "word long, n long")
                  .groupBy("word").agg(F.sum("n").alias("n")).checkpoint())
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    single = (F.col("n") * SYMBOLS >= total) | (F.col("word") == int(END))
    top = vocabulary.where(single).toArrow()
    symbols, uses = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    pairs = (rows(training).mapInArrow(_count_pairs(Lookup(symbols, np.arange(len(symbols)), -1)), "before long, after long, n long")
             .groupBy("before", "after").agg(F.sum("n").alias("n")).checkpoint())
    of = _exchange(pairs, len(symbols), classes, rounds)
    frequent = Lookup(symbols, of, -1)

    def class_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joint = np.zeros((2 * classes, classes), dtype=np.int64)
        for batch in batches:
            before = batch["before"].to_numpy()
            np.add.at(joint, (of[before // 2] * 2 + before % 2, of[batch["after"].to_numpy()]), batch["n"].to_numpy())
        before, after = np.nonzero(joint)
        yield pa.RecordBatch.from_arrays([pa.array(before), pa.array(after), pa.array(joint[before, after])],
                                         names=["before", "after", "n"])

    joint = np.zeros((2 * classes, classes))
    for row in (pairs.mapInArrow(class_pairs, "before long, after long, n long")
                .groupBy("before", "after").agg(F.sum("n").alias("n")).collect()):
        joint[row.before, row.after] = row.n

    cores = docs.sparkSession.sparkContext.defaultParallelism
    tasks = max(cores, -(-(total - int(uses.sum())) // TASK_USES))
    found = (rows(training).mapInArrow(_rare_uses(frequent, classes), "word long, place int, n int").repartition(tasks, "word")
             .mapInArrow(_classify(_fit(joint)), "word long, class long, n long").checkpoint())
    rare = found.where("word IS NOT NULL")

    # Uses of each class after each context, and different words in each class, frequent and rare ones.
    after, sizes = joint.copy(), np.bincount(of, minlength=classes).astype(float)
    for row in found.where("word IS NULL").groupBy("class").agg(F.sum("n").alias("n")).collect():
        after[row["class"] // classes, row["class"] % classes] += row.n
    for row in rare.groupBy("class").count().collect():
        sizes[row["class"]] += row["count"]
    share = (after.sum(0) + 1) / (after.sum() + classes)
    follow = np.log10((after + 5 * share) / (after.sum(1, keepdims=True) + 5))
    emit = np.log10(after.sum(0) + sizes + 1)
    #: A word not seen in training may belong to any class.
    unseen = np.log10((10 ** (follow - emit)).sum(1))

    common = rare.where(F.col("n") * FREQUENT >= total).toArrow()
    known = np.concatenate([symbols, common["word"].to_numpy().view(np.uint64)])
    counts, labels = np.concatenate([uses, common["n"].to_numpy()]), np.concatenate([of, common["class"].to_numpy()])
    kind = docs.schema[id_col].dataType.simpleString()
    scored = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("binary").alias("_text"),
                         F.xxhash64(id_col, text_col).alias("_row")).mapInArrow(
        _score(frequent, Lookup(known, np.arange(len(known)), -1), counts, labels, follow, emit),
        f"word long, _row long, _id {kind}, n_tokens long, n_known long, logs double, model double, context int, times long")

    def listed(values: np.ndarray, place: Column) -> Column:
        return F.get(F.array(*map(F.lit, values.reshape(-1).tolist())), place.cast("int"))
    looked = scored.join(rare.where(F.col("n") * FREQUENT < total), "word", "left")
    seen = F.col("n").isNotNull()
    model = F.when(seen, listed(follow - emit, F.col("context") * classes + F.col("class"))).otherwise(
        listed(unseen, F.col("context")))
    sums = looked.groupBy("_row").agg(
        F.max("_id").alias(id_col), F.sum(F.when(F.col("n_tokens") > 0, 1).otherwise(0)).alias("copies"),
        F.sum("n_tokens").alias("n_tokens"), F.sum(F.col("n_known") + F.when(seen, F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("logs") + F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("logs"),
        F.sum(F.col("model") + F.coalesce(F.col("times") * model, F.lit(0.0))).alias("model"))
    each = sums.select(id_col, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))),
                       *[(F.col(c) / F.col("copies")).alias(c) for c in ("n_tokens", "n_known", "logs", "model")])
    return each.select(
        id_col, F.col("n_tokens").cast("long").alias("n_tokens"), F.col("n_known").cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
        (F.col("logs") + F.col("model")).alias("score"),
        F.pow(F.lit(10.0), -(F.col("logs") + F.col("model")) / F.col("n_tokens")).alias("perplexity"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all ``documents`` by a model that one in seven of them, chosen by id, is held out from."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scores = score_documents(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score", "perplexity")
