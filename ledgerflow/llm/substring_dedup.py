"""Repeated passages, found by content-defined chunks.

A gear hash rolls over a text's words; where it is least within a window, a chunk ends. So chunk
ends depend on the words around them only: after an insertion the next ends are the same again,
and a passage gives the same inner chunks wherever it stands. Chunks are compared by digest over
the whole corpus. The first document that holds a chunk keeps it; elsewhere runs of repeated chunks
are cut out, if they are as long as the chunks inside a passage of `MIN_WORDS` words must be.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import written
from ledgerflow.llm.word_hashes import ODD, WordHashes, mixed

#: Passages of more words than this are found wherever they repeat.
MIN_WORDS = 50
WINDOW = 12
#: The gear hash shifts by 16 of its 64 bits at each word, so it sees the last four words.
SHIFT, CONTEXT = np.uint64(16), 4
#: What is left of such a passage without its first words, up to the first chunk end, and its last ones.
MIN_INNER = MIN_WORDS + 1 - (CONTEXT - 1) - 2 * WINDOW


def chunk_starts(words: np.ndarray) -> np.ndarray:
    """Where chunks start in a text of these word hashes; no chunk but the first and last is longer than WINDOW."""
    if not len(words):
        return np.zeros(0, np.int64)
    gear, rolled = words.copy(), words
    for _ in range(CONTEXT - 1):
        rolled = np.concatenate([np.zeros(1, np.uint64), rolled[:-1] << SHIFT])
        gear += rolled
    if len(gear) < WINDOW:
        return np.zeros(1, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(mixed(gear), WINDOW)
    ends = np.unique(windows.argmin(1) + np.arange(len(windows)))
    return np.unique(np.concatenate([[0], ends + 1]))[:len(ends) + 1 - (ends[-1] + 1 == len(words))]


def chunk_digests(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    if not len(words):
        return np.zeros(0, np.int64)
    lengths = np.diff(np.append(starts, len(words)))
    place = np.arange(len(words)) - np.repeat(starts, lengths)
    return np.add.reduceat(mixed(words + place.astype(np.uint64) * ODD), starts).view(np.int64)


def repeated_runs(starts: np.ndarray, repeated: np.ndarray, n_words: int, min_inner: int) -> list[tuple[int, int]]:
    """Word ranges of the runs of repeated chunks that have at least `min_inner` words."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], repeated.astype(np.int8), [0]])))
    bounds = np.append(starts, n_words)
    return [(int(bounds[a]), int(bounds[b])) for a, b in edges.reshape(-1, 2) if bounds[b] - bounds[a] >= min_inner]


def cut_words(text: str, runs: list[tuple[int, int]]) -> str:
    """`text` without these ranges of words and the white space after them."""
    places = [m.start() for m in re.finditer(r"\S+", text)] + [len(text)]
    kept, end = [], 0
    for first, last in runs:
        kept.append(text[end:places[first]])
        end = places[last]
    return "".join([*kept, text[end:]])


def shared_chunks(docs: DataFrame) -> DataFrame:
    """For each document (id, text): the digests of its chunks that a document of smaller id has too."""
    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            for i in range(0, len(batch), 1000):
                part = batch.iloc[i:i + 1000]
                found = []
                for text in part["text"]:
                    words = known.of(text.split())
                    found.append(np.unique(chunk_digests(words, chunk_starts(words))))
                yield pd.DataFrame({"id": part["id"].repeat([len(f) for f in found]),
                                    "digest": np.concatenate(found)})

    kind = docs.schema["id"].dataType.simpleString()
    each = written(docs.where("id IS NOT NULL AND text IS NOT NULL").mapInPandas(chunks, f"id {kind}, digest long"),
                   "chunks")
    first = each.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return (each.join(first.drop("n"), "digest").where("id > first")
            .groupBy("id").agg(F.collect_set("digest").alias("shared")))


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           min_words: int = MIN_WORDS) -> DataFrame:
    """`docs` as struct `row`, with `clean_text` and `removed_words`.

    The document with the smallest id keeps a passage; a document that repeats its own words keeps
    the first time. Passages of more than `min_words` words are found for sure, shorter ones from
    `MIN_INNER` words on if chunk ends happen to fit. The few words at a passage's ends that share a
    chunk with other text stay. Null texts stay null. Rows without an id are compared with
    themselves only, and rows that share an id count as one document.
    """
    min_inner = max(1, min_words - MIN_WORDS + MIN_INNER)

    def clean(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for texts, shared in batches:
            found = []
            for text, elsewhere in zip(texts, shared):
                words = known.of((text or "").split())
                starts = chunk_starts(words)
                digests = chunk_digests(words, starts)
                repeated = np.ones(len(digests), bool)
                repeated[np.unique(digests, return_index=True)[1]] = False
                if elsewhere is not None:
                    repeated |= np.isin(digests, np.asarray(elsewhere, np.int64))
                runs = repeated_runs(starts, repeated, len(words), min_inner) if repeated.any() else []
                found.append((cut_words(text, runs) if runs else text, sum(b - a for a, b in runs)))
            yield pd.DataFrame(found, columns=["text", "removed_words"])

    cleaned = F.pandas_udf(clean, "text string, removed_words int")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return (docs.select(F.col(id_col).alias("id"), F.struct("*").alias("row"))
            .join(shared_chunks(texts), "id", "left")
            .withColumn("cleaned", cleaned(F.col(f"row.{text_col}"), "shared"))
            .select("row", F.col("cleaned.text").alias("clean_text"), "cleaned.removed_words"))
