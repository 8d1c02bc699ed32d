"""Enrichment until drained: pending selection, provider replies and metadata update, repeated."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.enrichment import enrich_merchants
from ledgerflow.operators.merchants import apply_merchant_metadata, merchants_pending


def pending_in_order(store, dim: DataFrame) -> DataFrame:
    """All pending merchants with their place (from 0) in sorted order.

    The sort leaves them in ranges. Places are counted within each, then moved on by the sizes of the
    ranges before it, so no task sees all names.
    """
    in_range = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    ranges = store.write_step(
        merchants_pending(dim, 0).select("merchant_id", F.spark_partition_id().alias("part"),
                                         in_range.alias("row")), "pending")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.groupBy("part").agg(F.count(F.lit(1)).alias("size"))
              .select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start")))
    return ranges.join(starts, "part").select("merchant_id",
                                              (F.col("start") + F.col("row")).alias("place"))


def drain(store, seed: DataFrame, ask: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Runs enrichment rounds until one fills no pending merchant; returns the dimension with
    `enriched_round`, the round (from 1) that filled a merchant.

    `ask` takes the pending merchants (merchant_id, place) and returns a reply log. The log is written
    before it is read, so a provider is asked once. A batch whose call fails gets nothing until the next
    round. Each round but the last leaves fewer merchants pending, so the loop ends.
    """
    if store.merchants() is None:
        store.commit_merchants(seed)
    filled = store.spark.createDataFrame([], "merchant_id string, enriched_round int")
    number = 0
    while True:
        number += 1
        dim = store.merchants()
        pending = pending_in_order(store, dim)
        updates = enrich_merchants(store.write_step(ask(pending), "replies"), retry_limit=1)
        new = (pending.join(updates, "merchant_id", "left_semi")
               .select("merchant_id", F.lit(number).alias("enriched_round")))
        done = new.isEmpty()
        filled = store.write_step(filled.unionByName(new.distinct()), "filled")
        store.commit_merchants(apply_merchant_metadata(dim, updates))
        if done:
            return store.merchants().join(filled, "merchant_id", "left")
