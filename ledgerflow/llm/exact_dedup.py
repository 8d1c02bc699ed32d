"""Exact duplicates by a distributed content sort.

Documents are equal when their texts are, after deleting every space, tab, line feed, vertical
tab, form feed and carriage return. The job sorts the corpus by content: Spark samples splitters,
range-partitions the rows, sorts each range externally, and equal texts end up as neighbours,
which are compared in full. Of equal texts the row with the longest original text stays, then the
one with the smallest id.

Splitters are sampled from a short prefix and a hash of the content, never from whole texts, so
what the sampler sends to the driver doesn't grow with text length. A content that fills more than
one partition's share of the rows is dealt over `SALTS` sub-ranges; each is reduced to one row and
a count first, and a second, tiny sort compares these rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import shuffle_partitions, written

WHITE_SPACE = " \t\n\x0b\x0c\r"
SALTS = 256
PREFIX_CHARS = 16


def normalised(text):
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _sorted_neighbours(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each row (as struct `row`) with its place among its equal neighbours.

    `salt` is 0 for ordinary contents. Rows of a very frequent one have salts from 1 on, and
    their place and count hold within their salt only.
    """
    parts = shuffle_partitions(docs)
    content = normalised(F.col(f"row.{text_col}"))
    keyed = docs.select(F.struct("*").alias("row")).select(
        "row", F.substring(content, 1, PREFIX_CHARS).alias("prefix"),
        F.xxhash64(content).alias("hash"))
    # At most `parts` contents can each hold more than a 1/parts share of the rows.
    share = docs.count() // parts + 1
    frequent = (keyed.groupBy("hash").count().where(F.col("count") > share)
                .select("hash", F.lit(True).alias("frequent")))
    salt = F.when(F.col("frequent"), 1 + F.pmod(F.xxhash64(f"row.{id_col}"), F.lit(SALTS)))
    equal = Window.partitionBy("prefix", "hash", "salt", "content")
    ranked = equal.orderBy(F.desc("points"), F.asc_nulls_last("id"))
    return (keyed.join(F.broadcast(frequent), "hash", "left")
            .withColumn("salt", F.coalesce(salt, F.lit(0)))
            .repartitionByRange(parts, "prefix", "hash", "salt")
            .select("row", "prefix", "hash", "salt", content.alias("content"),
                    F.col(f"row.{id_col}").alias("id"),
                    F.coalesce(F.char_length(f"row.{text_col}"), F.lit(0)).alias("points"))
            .select("*", F.row_number().over(ranked).alias("place"),
                    F.first("id").over(ranked).alias("first_id"),
                    F.count("*").over(equal).alias("copies")))


def _frequent_winners(local: DataFrame) -> DataFrame:
    """For each very frequent content: the row that stays over all salts, and the group's size."""
    equal = Window.partitionBy("content")
    ranked = equal.orderBy(F.desc("points"), F.asc_nulls_last("first_id"), "salt")
    return (local.where((F.col("salt") > 0) & (F.col("place") == 1))
            .select("text_sha256", F.col("salt").alias("keep_salt"),
                    F.col("first_id").alias("keep_id"),
                    F.sum("copies").over(equal).alias("group_size"),
                    F.row_number().over(ranked).alias("order"))
            .where("order = 1").drop("order"))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: id, keep_id, group_size, kept, text_sha256 (of the content).

    A null text counts as empty, and empty texts are equal to each other. Null ids sort after all
    others. Of rows equal in text and id exactly one is kept. Other columns of `docs` don't
    matter. An empty table gives an empty result.
    """
    sha = F.sha2(F.encode("content", "UTF-8"), 256)
    head = (F.col("salt") > 0) & (F.col("place") == 1)
    local = written(
        _sorted_neighbours(docs.select(id_col, text_col), id_col, text_col)
        .select("id", "salt", "points", "place", "first_id", "copies", sha.alias("text_sha256"),
                F.when(head, F.col("content")).alias("content")), "content-sort")
    stays = (F.col("place") == 1) & (F.coalesce("keep_salt", F.lit(0)) == F.col("salt"))
    frequent = F.col("keep_salt").isNotNull()
    return (local.join(F.broadcast(_frequent_winners(local)), "text_sha256", "left")
            .select(F.col("id").alias(id_col),
                    F.when(frequent, F.col("keep_id")).otherwise(F.col("first_id"))
                    .alias("keep_id"),
                    F.coalesce("group_size", "copies").alias("group_size"),
                    stays.alias("kept"), "text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with one row left of each group of equal texts; all its columns are kept as they are."""
    sha = F.sha2(F.encode("content", "UTF-8"), 256)
    local = written(
        _sorted_neighbours(docs, id_col, text_col).where("place = 1")
        .select("row", "salt", "points", "place", "first_id", "copies",
                F.when(F.col("salt") > 0, sha).alias("text_sha256"),
                F.when(F.col("salt") > 0, F.col("content")).alias("content")), "content-sort")
    return (local.join(F.broadcast(_frequent_winners(local)), "text_sha256", "left")
            .where(F.coalesce("keep_salt", F.lit(0)) == F.col("salt")).select("row.*"))
