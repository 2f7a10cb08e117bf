"""A bounded sample of labelled documents, with their text statistics, to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm.statistics import text_statistics, words

MAX_LABELLED = 20_000


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> DataFrame:
    """About ``most`` labelled documents at most, chosen by a hash of their id: (text, quality, toxic, draw).

    Repeated labels of one id count once, with the lower quality and the higher
    toxicity; rows without an id or a quality are left out, a null toxicity is 0.
    ``draw`` is an even number from 0 to 99.
    """
    labels = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.coalesce(F.max("toxic"), F.lit(0)).alias("toxic"))
    total = max(1, labels.count())
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(total)) < most)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select(
        "text", "quality", "toxic", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(100)).alias("draw"))


def labelled_domains(docs: DataFrame, labels: DataFrame, domain_col: str, most: int = MAX_LABELLED) -> DataFrame:
    """Domain and text statistics (``domain``, ``s``) of about ``most`` labelled documents at most, chosen by a hash of their id.

    Of repeated labels of one id the first in order counts; rows without an id or domain are left out.
    """
    labels = labels.where(F.col("doc_id").isNotNull() & F.col(domain_col).isNotNull()).groupBy("doc_id").agg(
        F.min(domain_col).alias("domain"))
    total = max(1, labels.count())
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(total)) < most)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select(
        "domain", text_statistics(F.col("text"), [], False).alias("s")).checkpoint()


def flagged_words(sample: DataFrame) -> list[str]:
    """Words that mark toxic documents: in a tenth of them or more, and almost only there.

    There are at most ten times as many as a toxic document has different words on average.
    """
    total = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0))).first()[0]
    each = sample.select("toxic", F.explode(F.array_distinct(words(F.lower("text")))).alias("word"))
    found = (each.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
             .where((F.col("toxic") >= 5) & (F.col("toxic") * 10 >= total) & (F.col("toxic") >= F.col("n") * 0.9))
             .orderBy(F.desc("toxic"), "word"))
    return [row.word for row in found.collect()]


def labelled_statistics(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED,
                        repeats: bool = True) -> tuple[DataFrame, list[str]]:
    """Statistics (column ``s``) of the labelled sample, and the words that ``n_flagged`` counts."""
    sample = labelled_sample(docs, labels, most).checkpoint()
    flagged = flagged_words(sample)
    counted = text_statistics(F.col("text"), flagged, repeats)
    return sample.select("quality", "toxic", "draw", counted.alias("s")).checkpoint(), flagged
