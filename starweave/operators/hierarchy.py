"""Resolving parent-pointer chains (manager hierarchies) by pointer jumping.

Each round every unresolved row looks up the row its pointer names and
either inherits that row's answer or jumps to that row's pointer, so chain
lengths halve per round and ``ceil(log2 n) + 1`` rounds resolve every chain
that ends.  Rows still unresolved after that sit on or lead into a loop.
Every round is one equi-join; lineage is cut with reliable checkpoints in the
shared checkpoint folder.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.session import ensure_checkpoint_dir

CHECKPOINT_EVERY = 1


def resolve_chains(nodes: DataFrame, key: str, parent: str) -> DataFrame:
    """For every row of ``nodes`` (unique ``key``): level, top key and whether the chain is broken.

    A chain ends at a row with a null parent (broken false) or at a row whose
    parent matches no key (that row is the top, broken true).  A chain that
    revisits a row gets null level and top and broken true.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    base = nodes.select(F.col(key).alias("node"), F.col(parent).alias("parent"))
    known = base.select(F.col("node").alias("_known"))
    start = base.join(known, base.parent == known._known, "left")
    ends_here = F.col("parent").isNull() | F.col("_known").isNull()
    state = start.select(
        "node",
        F.when(ends_here, F.lit(None).cast("long")).otherwise(F.col("parent").cast("long")).alias("ptr"),
        F.when(ends_here, F.lit(0)).otherwise(F.lit(1)).cast("long").alias("hops"),
        F.when(ends_here, F.col("node")).alias("top"),
        F.when(ends_here, F.col("parent").isNotNull()).alias("broken"),
        ends_here.alias("done"),
    )
    n = state.count()
    rounds = int(math.ceil(math.log2(max(n, 2)))) + 1
    for i in range(rounds):
        look = state.select(F.col("node").alias("l_node"), F.col("ptr").alias("l_ptr"),
                            F.col("hops").alias("l_hops"), F.col("top").alias("l_top"),
                            F.col("broken").alias("l_broken"), F.col("done").alias("l_done"))
        j = state.join(look, state.ptr == look.l_node, "left")
        pending = ~F.col("done")
        inherit = pending & F.col("l_done")
        jump = pending & ~F.col("l_done")
        state = j.select(
            "node",
            F.when(jump, F.col("l_ptr")).when(inherit, F.lit(None).cast("long")).otherwise(F.col("ptr")).alias("ptr"),
            F.when(pending, F.col("hops") + F.col("l_hops")).otherwise(F.col("hops")).alias("hops"),
            F.when(inherit, F.col("l_top")).otherwise(F.col("top")).alias("top"),
            F.when(inherit, F.col("l_broken")).otherwise(F.col("broken")).alias("broken"),
            (F.col("done") | inherit).alias("done"),
        )
        if (i + 1) % CHECKPOINT_EVERY == 0:
            state = state.checkpoint(eager=True)
            if state.where(~F.col("done") & F.col("ptr").isNotNull()).limit(1).count() == 0:
                break
    return state.select(
        F.col("node").alias(key),
        F.when(F.col("done"), F.col("hops") + 1).cast("int").alias("level"),
        F.when(F.col("done"), F.col("top")).alias("top_key"),
        F.when(F.col("done"), F.col("broken")).otherwise(F.lit(True)).alias("broken"),
    )


def chain_members(nodes: DataFrame, key: str, parent: str) -> DataFrame:
    """Distinct (top, member) pairs: every row with itself and with all rows whose parents lead to it.

    Each round joins the pairs found with themselves, which doubles the chain
    length they cover, until no new pair turns up; loops end that way too.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    known = nodes.select(F.col(key).alias("top")).where("top IS NOT NULL").distinct()
    steps = nodes.select(F.col(parent).alias("top"), F.col(key).alias("member")).join(known, "top", "left_semi")
    pairs = known.select("top", F.col("top").alias("member")).union(steps).distinct().checkpoint()
    count, before = pairs.count(), -1
    while count != before:
        lower = pairs.select(F.col("top").alias("member"), F.col("member").alias("below"))
        pairs = pairs.join(lower, "member").select("top", F.col("below").alias("member")).distinct().checkpoint()
        count, before = pairs.count(), count
    return pairs
