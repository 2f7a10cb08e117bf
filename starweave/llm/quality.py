"""Quality rules learned from labelled documents as an ordered decision list.

Sequential covering: grow one conjunction of thresholds that picks out rejected
documents among those not yet covered, prune it on held-back documents, keep it
if it still holds there, and go on with what is left.  Every count is a Spark
aggregate over binned statistics; the result is a conditional expression.
"""

from __future__ import annotations

from math import log2
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.labelled import MAX_LABELLED, labelled_statistics
from starweave.llm.statistics import MEASURES, bind, text_statistics

STEPS = [i / 20 for i in range(1, 20)]
#: A document also fails with fewer words than this, or if more than half of its words repeat.
LEAST_WORDS, MOST_REPEATED = 50, 50


class Condition(NamedTuple):
    measure: str
    above: bool
    threshold: float

    def holds(self, s: Column) -> Column:
        value = MEASURES[self.measure](s)
        return value > self.threshold if self.above else value <= self.threshold


class RuleList(NamedTuple):
    """Conjunctions in order, each rejecting what it covers, and the words that the statistics count."""

    rules: list[list[Condition]]
    flagged: list[str]

    def accepts(self, s: Column) -> Column:
        """False for a document with statistics ``s`` that a rule covers, else true."""
        if not self.rules:
            return F.lit(True)
        out = F
        for rule in self.rules:
            out = out.when(covers(rule, s), False)
        return out.otherwise(True)


def covers(rule: list[Condition], s: Column) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.holds(s)
    return out


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> tuple[Condition, int, int] | None:
    """The condition with the highest information gain, with how many bad and good rows it keeps."""
    def bin_of(value: Column, own: list[float]) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, own)), lambda cut: cut < value))

    bins = F.array(*[F.struct(F.lit(name).alias("measure"), bin_of(F.col(name), own).alias("bin"))
                     for name, own in cuts.items()])
    counts: dict[str, dict[int, list[int]]] = {name: {} for name in cuts}
    for row in (rows.select("bad", F.inline(bins)).groupBy("measure", "bin")
                .agg(F.sum("bad").alias("bad"), F.count("*").alias("n")).collect()):
        counts[row.measure][row.bin] = [row.bad, row.n - row.bad]
    all_bad, all_good = (sum(c[i] for c in next(iter(counts.values())).values()) for i in (0, 1))
    best, best_gain = None, 0.0
    for name, own in cuts.items():
        for k, cut in enumerate(own):
            for above in (True, False):
                bad, good = (sum(c[i] for b, c in counts[name].items() if (b > k) == above) for i in (0, 1))
                if bad:
                    gain = bad * (log2(bad / (bad + good)) - log2(all_bad / (all_bad + all_good)))
                    if gain > best_gain + 1e-9:
                        best, best_gain = (Condition(name, above, cut), bad, good), gain
    return best


def learn_rules(docs: DataFrame, labels: DataFrame, most_labelled: int = MAX_LABELLED,
                least_precision: float = 0.95) -> RuleList:
    """Learn rules that reject documents like those labelled as of low quality or toxic.

    At most ``most_labelled`` labelled documents (about) are used; two thirds grow
    the rules, one third prunes and tests them.  A rule is kept if at least
    ``least_precision`` of what it covers in either part is bad, so doubtful
    documents stay; learning ends with the first that is not.  Without labels of both
    kinds there are no rules.
    """
    stats, flagged = labelled_statistics(docs, labels, most_labelled)
    s = F.col("s")
    rows = stats.select(((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int").alias("bad"),
                        (F.col("draw") < 67).alias("grow"), "s",
                        *[measure(s).alias(name) for name, measure in MEASURES.items()]).checkpoint()
    found = rows.groupBy("bad").agg(*[F.percentile_approx(name, STEPS, 1000).alias(name) for name in MEASURES]).collect()
    cuts = {name: sorted({0.0, *(v for row in found for v in row[name])}) for name in MEASURES}
    rules: list[list[Condition]] = []
    while len(found) == 2:
        left = rows.where(RuleList(rules, flagged).accepts(s))
        rule: list[Condition] = []
        while True:
            step = _best_condition(left.where(F.col("grow") & covers(rule, s)), cuts)
            if step is None or step[0] in rule:
                break
            rule.append(step[0])
            if not step[2]:
                break
        if not rule:
            break
        prefixes = [rule[:n] for n in range(1, len(rule) + 1)]
        tallies = left.agg(*[F.struct(*[
            F.coalesce(F.sum(F.when(covers(p, s) & (F.col("grow") == part) & (F.col("bad") == bad), 1)), F.lit(0))
            for part in (True, False) for bad in (1, 0)]) for p in prefixes]).first()
        kept = max(range(len(prefixes)), key=lambda i: (
            (tallies[i][2] - tallies[i][3]) / max(1, tallies[i][2] + tallies[i][3]), tallies[i][2]))
        grown_bad, grown_good, held_bad, held_good = tallies[kept]
        if grown_bad < 3 or any(bad < least_precision * (bad + good) for bad, good in (
                (grown_bad, grown_good), (held_bad, held_good))):
            break
        rules.append(prefixes[kept])
    return RuleList(rules, flagged)


def judged(docs: DataFrame, rules: RuleList, text_col: str = "text") -> Column:
    """Statistics of a text with ``base_failed`` and ``kept``, as one struct."""
    def judge(s: Column) -> Column:
        failed = (s.n_words < LEAST_WORDS) | (100 * s.n_repeat_words > MOST_REPEATED * s.n_words)
        counts = [s[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
        return F.struct(*counts, failed.alias("base_failed"), (~failed & rules.accepts(s)).alias("kept"),
                        s.n_flagged.alias("n_flagged"))
    return bind(text_statistics(docs[text_col], rules.flagged), judge)


def keep_accepted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, with all their columns, that pass the fixed limits and the learned rules."""
    return docs.where(judged(docs, learn_rules(docs, labels))["kept"])


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict for each of ``documents``, by rules learned from ``labels``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    rules = learn_rules(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return docs.select("doc_id", judged(docs, rules).alias("verdict")).select("doc_id", "verdict.*")
