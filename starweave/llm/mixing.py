"""Mixing documents of soft domains to target shares of all words.

A naive Bayes classifier over binned text statistics, learned from a labelled
table, gives every document a probability for each domain.  Projected gradient
descent on least squares then finds nonnegative rates at which the expected words
of each domain meet their targets; a rate is how many times a document is used.

Domains are sources, topics or styles that are named in the labels, or by default
good, poor and toxic text.  Of these, all good text is wanted and the others have
upper bounds.  A target that cannot be met, for example because clean text looks a
little like another domain, is not moved: the result tells what was reached.

The bins allow a bounded number of different probabilities (3,840).  Documents
with the same ones form a cell: they share their gradient and so their rate, and
each iteration sums over cells instead of documents.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.labelled import MAX_LABELLED, labelled_domains, labelled_statistics
from starweave.llm.statistics import MEASURES, bind, text_statistics

DOMAINS = ("good", "poor", "toxic")
#: Shares of all words in the mixture; those of domains other than ``WANTED`` are upper bounds.
TARGETS = {"good": 0.94, "poor": 0.01, "toxic": 0.05}
WANTED = "good"
ITERATIONS = 100
#: Bin edges of each measure; flagged words and symbols tell most.
EDGES = {
    "flagged_words": (0.0, 1.0, 3.0), "symbol_share": (0.0, 0.01, 0.05), "upper_share": (0.02, 0.05, 0.2),
    "marks_per_word": (0.0, 0.05, 0.3), "word_length": (3.0, 4.0, 5.0, 6.0), "repeated_lines": (0.0, 3.0),
}


def _bins(s: Column) -> list[Column]:
    """For each measure how many of its edges a document's value exceeds."""
    return [reduce(lambda a, b: a + b, [(MEASURES[name](s) > edge).cast("int") for edge in edges]).alias(name)
            for name, edges in EDGES.items()]


def learn_domains(docs: DataFrame, labels: DataFrame, domains: tuple[str, ...] = DOMAINS, domain_col: str | None = None,
                  most_labelled: int = MAX_LABELLED):
    """A function from text to an array of domain probabilities in the order of ``domains``.

    ``domain_col`` names the labels' column with each document's domain; labels of
    other domains are left out.  Without it, toxic documents are one domain and
    others divide by their labelled quality.  A domain without labelled documents
    gets next to no probability.
    """
    if domain_col is None:
        stats, flagged = labelled_statistics(docs, labels, most_labelled, repeats=False)
        domain = F.when(F.col("toxic") == 1, 2).when(F.col("quality") == 0, 1).otherwise(0)
    else:
        stats, flagged = labelled_domains(docs, labels.where(F.col(domain_col).isin(*domains)), domain_col, most_labelled), []
        domain = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")).cast("int") - 1
    rows = stats.select(domain.alias("domain"), *_bins(F.col("s"))).checkpoint()
    pairs = F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), F.col(name).alias("bin")) for name in EDGES]))
    counts = {(r.domain, r.measure, r.bin): r.n for r in rows.select("domain", pairs.alias("p"))
              .groupBy("domain", "p.measure", "p.bin").agg(F.count("*").alias("n")).collect()}
    first = next(iter(EDGES))
    sizes = [sum(n for (d, measure, _), n in counts.items() if (d, measure) == (k, first)) for k in range(len(domains))]

    def log_share(k: int, name: str, b: int) -> Column:
        return F.log(F.lit((counts.get((k, name, b), 0) + 0.1) / (sizes[k] + 0.1 * (len(EDGES[name]) + 1))))

    def probabilities(s: Column) -> Column:
        own = dict(zip(EDGES, _bins(s)))
        scores = [reduce(lambda a, b: a + b, [F.log(F.lit((sizes[k] + 0.01) / (sum(sizes) + 0.03)))] + [
            F.get(F.array(*[log_share(k, name, b) for b in range(len(edges) + 1)]), own[name])
            for name, edges in EDGES.items()]) for k in range(len(domains))]
        return bind(F.array(*scores), lambda x: bind(
            F.transform(x, lambda v: F.exp(v - F.array_max(x))), lambda e: F.transform(
                e, lambda v: v / F.aggregate(e, F.lit(0.0), lambda a, b: a + b))))

    return lambda text: bind(text_statistics(text, flagged, repeats=False), lambda s: F.struct(
        F.greatest(s.n_words, F.lit(1)).alias("n_words"), probabilities(s).alias("domains")))


class Mixture(NamedTuple):
    """Rates of cells (cell, rate), and the words of each domain that were aimed at and are expected."""

    rates: DataFrame
    target_words: list[float]
    expected_words: list[float]


def fit_rates(cells: DataFrame, targets: dict[str, float], wanted: str | None = None,
              iterations: int = ITERATIONS) -> Mixture:
    """Fit rates for cells, arrays of domain probabilities, with ``n_words``, by projected gradient descent.

    Without ``wanted`` every domain has a target and the mixture is as long as the
    input.  With it, all words of that domain set the length, the other targets are
    upper bounds, and documents that most probably belong to it are used at least
    once.  Minimises the squared differences between expected words and target, or
    words above the bound, each relative to the words the domain has, so that a step
    length of one is safe.
    """
    names = list(targets)
    parts = [targets[name] / sum(targets.values()) for name in names]
    share = [F.get("cell", F.lit(k)) for k in range(len(names))]
    main = names.index(wanted) if wanted else None
    least = F.lit(0.0) if main is None else F.when(share[main] >= F.greatest(*share), 1.0).otherwise(0.0)
    cells = cells.withColumn("rate", F.lit(1.0)).withColumn("least", least).checkpoint()

    def words(rate: Column) -> list[float]:
        return list(cells.agg(*[F.coalesce(F.sum(F.col("n_words") * p * rate), F.lit(0.0)) for p in share]).first())

    def moved(steps: list[list[float]]) -> Column:
        """The rate after all steps, each projected to what is allowed."""
        if not steps:
            return F.col("rate")
        listed = F.array(*[F.array(*map(F.lit, step)) for step in steps])
        return F.aggregate(listed, F.col("rate"), lambda r, g: F.greatest(F.col("least"), r - sum(
            p * F.get(g, F.lit(k)) for k, p in enumerate(share))))

    present = words(F.lit(1.0))
    total = sum(present) if main is None else present[main] / parts[main] if parts[main] > 0 else 0.0
    aims, past, now = [part * total for part in parts], [], present
    while True:
        gaps = [(now[k] - aims[k]) / present[k] if present[k] > 0 else 0.0 for k in range(len(names))]
        gaps = [gap if main in (k, None) else max(gap, 0.0) for k, gap in enumerate(gaps)]
        if len(past) == iterations or max(map(abs, gaps)) < 1e-3:
            return Mixture(cells.select("cell", moved(past).alias("rate")), aims, now)
        past.append(gaps)
        before, now = now, words(moved(past))
        if max(abs(a - b) / max(p, 1.0) for a, b, p in zip(before, now, present)) < 1e-5:  # what is missing cannot be had
            return Mixture(cells.select("cell", moved(past).alias("rate")), aims, now)


def with_domains(docs: DataFrame, labels: DataFrame, text_col: str = "text", domains: tuple[str, ...] = DOMAINS,
                 domain_col: str | None = None) -> DataFrame:
    """The documents with ``n_words`` and ``domains``, their probabilities; empty and null texts count as one word.

    Columns of these names are replaced.
    """
    found = learn_domains(docs, labels, domains, domain_col)(F.col(text_col))
    kept = [c for c in docs.columns if c not in ("n_words", "domains")]
    return docs.select(*kept, found.alias("_found")).select(*kept, "_found.*")


def with_rates(found: DataFrame, targets: dict[str, float] | None = None, wanted: str | None = None) -> DataFrame:
    """Add ``rate``, ``copies``, ``target_words`` and ``expected_words`` to documents with domains.

    ``copies`` is the rate rounded up or down by a hash of the row, so that its
    mean is the rate.  The last two are the same in every row: for each domain the
    words aimed at and those that the rates give.  Columns of these names are
    replaced.  Documents are grouped by their exact probabilities, so ``found``
    should be saved or checkpointed.  Without targets, all good text is wanted.
    """
    found = found.drop("rate", "copies", "target_words", "expected_words")
    if targets is None:
        targets, wanted = TARGETS, WANTED
    mixture = fit_rates(found.groupBy(F.col("domains").alias("cell")).agg(F.sum("n_words").alias("n_words")), targets, wanted)
    draw = F.pmod(F.xxhash64(*found.columns), F.lit(1_000_000)) / 1_000_000
    copies = (F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("int")).cast("int")
    # The bins bound the number of cells, so their rates fit every task.
    return (found.join(F.broadcast(mixture.rates.toDF("_of", "rate")), F.col("domains") == F.col("_of"))
            .withColumn("copies", copies).drop("_of")
            .withColumn("target_words", F.array(*map(F.lit, mixture.target_words)))
            .withColumn("expected_words", F.array(*map(F.lit, mixture.expected_words))))


def mix_documents(docs: DataFrame, labels: DataFrame, targets: dict[str, float] | None = None,
                  domain_col: str | None = None) -> DataFrame:
    """The documents, each as often as its rate says, with their own columns, whatever those are called.

    ``targets`` gives the share of all words for each domain that ``domain_col`` of
    the labels names; by default all good text is wanted.  Empty and null texts are
    documents of one word; an empty table stays empty.
    """
    found = learn_domains(docs, labels, tuple(targets or TARGETS), domain_col)(F.col("text"))
    packed = docs.select(F.struct(*docs.columns).alias("_doc"), found.alias("_found")).select("_doc", "_found.*")
    mixed = with_rates(packed.checkpoint(), targets).where("copies > 0")
    return mixed.select("_doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_doc.*")


def document_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often to use each of ``documents`` so that good text makes up the whole mixture."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = with_domains(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return with_rates(found.select("doc_id", "n_words", "domains").checkpoint())
