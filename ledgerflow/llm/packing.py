"""Batches of documents of similar length, with as little padding as possible.

Documents of a batch are padded to their bucket's length. Dynamic programming over the histogram
of all lengths finds the bucket boundaries with the least padding in total. Within a bucket,
batches take as many documents as the token budget allows at the bucket's length.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import shuffle_partitions, written

BUCKETS = 16
TOKEN_BUDGET = 65_536
#: Lengths up to 256 are told apart exactly; above, each doubling has so many steps.
STEPS = 128


def token_count(text):
    """Words and single signs; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")), F.lit(0)).cast("long")


def length_level(length):
    """`length` rounded up to a step of the histogram, which so has a few thousand levels at most."""
    step = F.greatest(F.lit(1.0), F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(length, F.lit(1)))) + 1) / (2 * STEPS))
    return (F.ceil(length / step) * step).cast("long")


def best_boundaries(levels: np.ndarray, counts: np.ndarray, buckets: int = BUCKETS) -> list[int]:
    """Upper lengths of at most `buckets` buckets with the least padding.

    `levels` ascend; `counts` says how many documents have each. A bucket from level i to j pads
    its documents to levels[j].
    """
    n = len(levels)
    if n <= buckets:
        return [int(x) for x in levels]
    before = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    least = levels * before[1:]  # padded tokens with one bucket up to j
    starts = []
    for _ in range(buckets - 1):
        # cost[i, j]: the levels before i as found so far, those from i to j in one more bucket
        cost = np.concatenate([[0.0], least])[:n, None] + levels[None, :] * (before[None, 1:] - before[:n, None])
        cost[np.tril_indices(n, -1)] = np.inf
        starts.append(cost.argmin(0))
        least = cost.min(0)
    ends, j = [], n - 1
    for start in reversed(starts):
        ends.append(int(levels[j]))
        j = start[j] - 1
        if j < 0:
            return ends[::-1]
    return [int(levels[j]), *ends[::-1]]


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", buckets: int = BUCKETS,
                   token_budget: int = TOKEN_BUDGET, keep: tuple[str, ...] = (), length: Column | None = None) -> DataFrame:
    """One row per row of `docs`: id, n_tokens, bucket_length, batch (within its bucket), slot, and the
    columns `keep`.

    `length` is each document's number of tokens, by default its words and signs. A tokenizer's counts
    keep batches within the budget exactly.

    Every document is in exactly one batch. Batches of a bucket are full but for the last. A
    document longer than the budget fills a batch by itself; empty and null texts have length 0
    and share a batch size of `token_budget` documents. Repeated rows are packed as often as they
    occur. An empty table gives no rows.
    """
    n_tokens = (token_count(F.col(text_col)) if length is None else length).alias("n_tokens")
    kept = F.struct(*[F.col(f"`{c}`") for c in keep] or [F.lit(None).alias("none")]).alias("kept")
    lengths = written(docs.select(F.col(id_col).alias("id"), n_tokens, kept)
                      .withColumn("level", length_level(F.col("n_tokens"))), "lengths")
    histogram = lengths.groupBy("level").count().orderBy("level").toPandas()
    if histogram.empty:
        ends = [0]
    else:
        ends = best_boundaries(histogram["level"].to_numpy(float), histogram["count"].to_numpy(), buckets)
    bucket = F.coalesce(*[F.when(F.col("level") <= end, F.lit(end)) for end in ends]).cast("long")
    # A bucket is numbered in parts of about equal size, so that a very common length isn't one task.
    share = max(1, int(histogram["count"].sum()) // (4 * shuffle_partitions(docs)))
    sizes = histogram.groupby(np.searchsorted(ends, histogram["level"]))["count"].sum()
    parts = F.coalesce(*[F.when(F.col("bucket_length") == end, F.lit(int(sizes.get(i, 0)) // share + 1))
                         for i, end in enumerate(ends)])
    placed = (lengths.withColumn("bucket_length", bucket)
              .withColumn("part", F.pmod(F.xxhash64("id", "n_tokens"), parts)))
    key = ["bucket_length", "part"]
    earlier = Window.partitionBy("bucket_length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy(*key).count()  # one row per part: about four per task
               .select(*key, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset")))
    number = F.row_number().over(Window.partitionBy(*key).orderBy("id", "n_tokens")) - 1
    fits = F.greatest(F.lit(1), F.floor(F.lit(token_budget) / F.greatest("bucket_length", F.lit(1)))).cast("long")
    return (placed.withColumn("number", number).join(F.broadcast(offsets), key)
            .withColumn("number", F.col("number") + F.col("offset"))
            .select(F.col("id").alias(id_col), "n_tokens", "bucket_length",
                    F.floor(F.col("number") / fits).alias("batch"), (F.col("number") % fits).alias("slot"),
                    *[F.col("kept")[c].alias(c) for c in keep]))
