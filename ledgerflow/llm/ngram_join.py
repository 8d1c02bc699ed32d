"""Near-duplicate documents: a similarity join on sets of word n-grams.

Two documents are linked if the Jaccard similarity of their sets of five-word shingles is at least
0.8. MinHash signatures are cut into bands, whose number and length are chosen for the wanted
recall, and documents that share a band hash are candidates.

Candidates aren't spelled out as pairs. Exact copies are one candidate; documents connected through
band hashes form a family, and each family's texts meet in one task, or, if there are many, in one
task for each two blocks of them. There all pairs are compared on their full n-gram sets, and only
each document's number of links and its nearest class leave the task. So a thousand near copies
give a thousand rows, not half a million, and no link is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.tables import written
from ledgerflow.llm.word_hashes import ODD, WordHashes, mixed, shingles

SIZE = 5
SIMILARITY = 0.8
RECALL = 0.999
MAX_HASHES = 128
BLOCK_DOCS = 1_000
BLOCK_SHINGLES = 500_000
COLUMNS_AT_ONCE = 8_192


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL) -> tuple[int, int]:
    """(bands, rows): the longest bands that find a pair of this similarity with this probability."""
    fits = [(math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows)), rows) for rows in range(1, 33)]
    return max((x for x in fits if x[0] * x[1] <= MAX_HASHES), key=lambda x: x[1])


def band_hashes(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    factors = mixed(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.full(bands * rows, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(grams), 4096):
        np.minimum(least, (grams[i:i + 4096, None] * factors).min(0), out=least)
    total = np.arange(bands, dtype=np.uint64)
    for i in range(rows):
        total = mixed(total * ODD + least[i::rows])
    return total.view(np.int64)


def _signatures(docs: DataFrame, bands: int, rows: int, size: int) -> DataFrame:
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            found = []
            for key, text in zip(batch["id"], batch["text"]):
                words = " ".join((text or "").lower().split())
                if words:
                    grams = shingles(words, known, size)
                    found.append((key, xxhash.xxh3_128_digest(words.encode("utf-8", "replace")), len(grams),
                                  band_hashes(grams, bands, rows).tolist()))
                else:
                    found.append((key, None, 0, None))
            yield pd.DataFrame(found, columns=["id", "content", "size", "bands"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInPandas(sign, f"id {kind}, content binary, size int, bands array<long>")


def linked(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Whether each two sets are similar enough."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    found, at, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(counts > 1) - 1  # only n-grams of two sets or more can be common ones
    columns = np.where(counts > 1, shared, -1)[at]
    rows = np.repeat(np.arange(n), sizes)
    rows, columns = rows[columns >= 0], columns[columns >= 0]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common = np.zeros((n, n), np.float32)
    for start in range(0, len(found) and int(shared[-1]) + 1, COLUMNS_AT_ONCE):
        a, b = np.searchsorted(columns, [start, start + COLUMNS_AT_ONCE])
        has = np.zeros((n, COLUMNS_AT_ONCE), np.float32)
        has[rows[a:b], columns[a:b] - start] = 1
        common += has @ has.T
    similar = common >= similarity * (sizes[:, None] + sizes - common) - 1e-6
    np.fill_diagonal(similar, False)
    return similar


def _verify(task: pd.DataFrame, size: int, similarity: float) -> pd.DataFrame:
    known, found = WordHashes(), []
    for (_, low, high), family in task.groupby(["component", "low", "high"]):
        family = family.drop_duplicates("id").sort_values("id")
        ids = family["id"].to_numpy()
        similar = linked([shingles(t, known, size) for t in family["text"]], similarity)
        if low != high:  # pairs within a block count in the block's own task, also if the other block is empty
            blocks = family["block"].to_numpy()
            similar &= blocks[:, None] != blocks
        nearest, before = np.arange(len(ids)), None
        while before is None or (nearest != before).any():
            before = nearest
            nearest = np.minimum(before, np.where(similar, before, len(ids)).min(1))
        links = similar @ family["copies"].to_numpy()
        found.append(pd.DataFrame({"id": ids, "first": ids[nearest], "links": links}))
    return pd.concat(found)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SIZE,
                    similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per row of `docs`: id, class_id, links.

    `class_id` is the smallest id among all documents that are connected by links, `links` the
    number of other documents that this one is similar to. Words are compared in lower case. A text
    of fewer than `size` words is a single shingle. Null and empty texts have no words and are
    linked to nothing. Rows without an id get a null class; rows that share an id count as one
    document.
    """
    bands, rows = choose_bands(similarity, recall)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = written(_signatures(texts, bands, rows, size), "signatures")
    copies = written(signed.where("id IS NOT NULL AND content IS NOT NULL").groupBy("content")
                     .agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.first("size").alias("size"),
                          F.first("bands").alias("bands")), "copies")
    buckets = copies.select("first", F.explode("bands").alias("band"))
    heads = buckets.groupBy("band").agg(F.min("first").alias("head"), F.count("*").alias("n")).where("n > 1")
    families = connected_components(buckets.join(heads, "band").select(F.col("first").alias("a"),
                                                                       F.col("head").alias("b")))
    members = written(families.withColumnRenamed("node", "first").join(copies, "first")
                      .select(F.col("first").alias("id"), "component", "copies", "size"), "families")
    checked = written(_compare(texts, members, size, similarity), "links")
    classes = connected_components(checked.select(F.col("id").alias("a"), F.col("first").alias("b")))
    links = checked.groupBy("id").agg(F.sum("links").alias("links"))
    by_content = (copies.select("content", F.col("first"), "copies")
                  .join(classes.withColumnRenamed("node", "first"), "first", "left")
                  .join(links.withColumnRenamed("id", "first"), "first", "left")
                  .select("content", F.coalesce("component", "first").alias("class_id"),
                          (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return (signed.join(by_content, "content", "left")
            .select(F.col("id").alias(id_col),
                    F.when(F.col("id").isNotNull(), F.coalesce("class_id", "id")).alias("class_id"),
                    F.coalesce("links", F.lit(0)).cast("long").alias("links")))


def _compare(texts: DataFrame, members: DataFrame, size: int, similarity: float) -> DataFrame:
    """Deals the families' texts to tasks of bounded size and compares them there."""
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_DOCS, F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    sizes = members.groupBy("component").agg(F.count("*").alias("n"), F.sum("size").alias("shingles"))
    total = members.agg(F.sum("size")).first()[0] or 0
    small = F.pmod(F.xxhash64("component"), F.lit(4 * total // BLOCK_SHINGLES + 1))  # small families share tasks
    dealt = (members.join(sizes.select("component", blocks.alias("blocks")), "component")
             .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")))
    return (texts.hint("merge").join(dealt, "id")  # the same plan at every size
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .withColumn("task", F.when(F.col("blocks") == 1, small)
                        .otherwise(F.xxhash64("component", "low", "high")))
            .select("task", "component", "low", "high", "block", "id", "copies", "text")
            .groupBy("task").applyInPandas(lambda task: _verify(task, size, similarity),
                                           texts.select("id", F.col("id").alias("first"),
                                                        F.lit(0).cast("long").alias("links")).schema))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with one document left of each class, the one with the smallest id.

    Rows without an id stay, and rows that share an id stay or go together.
    """
    gone = near_duplicates(docs, id_col, text_col).where(F.col("class_id") != F.col(id_col)).select(id_col)
    return docs.join(gone, id_col, "left_anti").select(docs.columns)
