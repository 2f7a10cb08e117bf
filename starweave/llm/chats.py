"""Chat formatting of logged conversations, without snapshots of longer ones.

Clients often log a conversation again after every turn, so most records are
prefixes of others.  Every prefix of a conversation gets a rolling hash; a
conversation whose whole hash is that of a prefix of a longer one is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _ordered(turns: DataFrame) -> DataFrame:
    return turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """For each conversation and position the 128-bit hash of all turns so far, and whether it is the last."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(order)
    numbered = _ordered(turns).distinct().withColumn("place", place)
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return numbered.select(
        "conv_id", "place", F.expr("bit_xor(xxhash64(place, role, text))").over(so_far).alias("a"),
        F.expr("bit_xor(xxhash64(text, role, place, 1))").over(so_far).alias("b"),
        F.lead("place").over(Window.partitionBy("conv_id").orderBy("place")).isNull().alias("last"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Ids and lengths of the conversations that are no prefix of a longer one; of equal ones, the smallest id.

    Turns are ordered by number, then role and text; exact repeats of a turn
    count once.  Rows without a conversation id belong to none.
    """
    hashes = prefix_hashes(turns).checkpoint()
    whole = hashes.where("last").groupBy("a", "b", "place").agg(F.min("conv_id").alias("conv_id"))
    prefixes = hashes.where("NOT last").select("a", "b", "place").distinct()
    return whole.join(prefixes, ["a", "b", "place"], "left_anti").select("conv_id", F.col("place").alias("n_turns"))


def format_chats(turns: DataFrame) -> DataFrame:
    """One training text for each maximal conversation: ``<|role|>``, the turn and ``<|end|>`` for every turn.

    Returns (conv_id, n_turns, text).  A null role is written as unknown, a null
    text as an empty turn; an empty table gives no rows.
    """
    kept = maximal_conversations(turns)
    line = F.concat(F.lit("<|"), F.col("role"), F.lit("|>\n"), F.col("text"), F.lit("<|end|>\n"))
    own = _ordered(turns).distinct().join(kept.select("conv_id"), "conv_id", "left_semi")
    rendered = own.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", F.col("text").alias("said"), line.alias("line")))).alias("turns"))
    return rendered.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                           F.array_join(F.col("turns.line"), "").alias("text"))


def conversation_texts(spark: SparkSession, root: str) -> DataFrame:
    """Formatted texts of the ``conversations`` that no longer one contains."""
    return format_chats(spark.read.parquet(f"{root}/conversations.parquet"))
