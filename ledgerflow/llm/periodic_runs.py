"""Runs of repeating words: stretches in which the same few words come again and again.

A run is a stretch of consecutive words with smallest period q, at least four periods and six words
long, that no neighbouring word extends. They are found by Lyndon roots: for either order of the
words, the longest Lyndon word that starts at a place is the only period to try there, and it is
extended both ways by the longest common extensions that two suffix trees answer, one of the text
and one of its reversal. So all runs take about n log n steps, however they nest or overlap.

Every run repeats its four-word sequences at a distance of its period. A cheap look at these comes
first, and trees are built only for stretches that can hold a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_PERIODS = 4
MIN_WORDS = 6
WINDOW = 4  # words of the sequences whose repeats point to runs
END = -1  # ends a sequence; smaller than every word

RESULT = "runs array<struct<start: long, length: long, period: long>>, collapsed_text string"


class SuffixTree:
    """Ukkonen's suffix tree of a list of whole numbers, none below 0, with common extensions."""

    def __init__(self, items: list[int]):
        text = [*items, END]
        self.size = size = len(text)
        start, end, link, children = [0], [0], [0], [{}]
        self.start, self.end, self.children = start, end, children
        node = edge = length = waiting = 0
        for i, item in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = i
                child = children[node].get(text[edge])
                if child is None:
                    children[node][text[edge]] = len(start)
                    at = node
                else:
                    span = end[child] - start[child]
                    if length >= span:
                        node, edge, length = child, edge + span, length - span
                        continue
                    middle = start[child] + length
                    if text[middle] == item:
                        if unlinked:
                            link[unlinked] = node
                        length += 1
                        break
                    at = len(start)
                    children[node][text[edge]] = at
                    start.append(start[child])
                    end.append(middle)
                    link.append(0)
                    children.append({text[middle]: child, item: at + 1})
                    start[child] = middle
                start.append(i)  # a leaf, which reaches to the end of the text
                end.append(size)
                link.append(0)
                children.append(None)
                if unlinked:
                    link[unlinked] = at
                unlinked = at
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length, edge = length - 1, i - waiting + 1
        self._index()

    def _tour(self, largest_first: bool) -> tuple[list[int], list[int], list[int]]:
        """String depths along the Euler tour, with the leaves' places in it and their suffixes.

        Children are visited in the order of their first words, the end of the text always first.
        """
        start, end, children, size = self.start, self.end, self.children, self.size
        depth = [0] * len(start)
        depths, places, suffixes, stack = [], [], [], [0]
        while stack:
            node = stack.pop()
            if node < 0:  # back at the parent
                depths.append(depth[~node])
                continue
            own = depth[node]
            below = children[node]
            if below is None:
                places.append(len(depths))
                suffixes.append(size - own)
            else:
                words = sorted(below, reverse=not largest_first)  # the last one pushed comes first
                if largest_first and words[0] == END:
                    words.append(words.pop(0))
                for word in words:
                    child = below[word]
                    depth[child] = own + end[child] - start[child]
                    stack += (~node, child)
            depths.append(own)
        return depths, places, suffixes

    def _index(self) -> None:
        depths, places, suffixes = self._tour(False)
        self.rank = np.empty(self.size, np.int64)
        self.rank[suffixes] = np.arange(self.size)
        # The lowest depth on the way from each leaf to the next is that of their common ancestor.
        levels = [np.minimum.reduceat(np.array(depths, np.int32), places)]
        while 1 << len(levels) < self.size:
            half = 1 << len(levels) - 1
            levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
        self.levels = levels

    def reverse_rank(self) -> np.ndarray:
        """Each suffix's rank if larger words came first; a shorter text still precedes its extensions."""
        rank = np.empty(self.size, np.int64)
        rank[self._tour(True)[2]] = np.arange(self.size)
        return rank

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words the suffixes from a and b (never equal) have in common at their start."""
        low, high = np.minimum(self.rank[a], self.rank[b]), np.maximum(self.rank[a], self.rank[b])
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level):
            of = level == k
            found = self.levels[k]
            out[of] = np.minimum(found[low[of]], found[high[of] - (1 << k)])
        return out


def lyndon_lengths(rank: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word from each place: up to the next smaller suffix."""
    rank = rank.tolist()
    size = len(rank)
    length = [1] * size
    for i in range(size - 1, -1, -1):
        own, after = rank[i], i + 1
        while after < size and rank[after] > own:
            after += length[after]
        length[i] = after - i
    return np.array(length)


def tree_runs(items: list[int]) -> list[tuple[int, int, int]]:
    """All runs of a list as (start, length, period), by start, then period."""
    size = len(items)
    ahead, back = SuffixTree(items), SuffixTree(items[::-1])
    runs = set()
    for rank in (ahead.rank, ahead.reverse_rank()):
        period = lyndon_lengths(rank[:-1])
        root = np.flatnonzero(period * MIN_PERIODS <= size)
        period = period[root]
        before = back.common(size - root, size - root - period)
        length = before + period + ahead.common(root, root + period)
        long = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
        runs.update(zip((root - before)[long].tolist(), length[long].tolist(), period[long].tolist()))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def repeating_stretches(words: np.ndarray) -> list[tuple[int, int]]:
    """Stretches (start, end) outside of which there is no run.

    In a run of period q each four-word sequence comes again q words away, and q is at most a quarter
    of the run. So places whose sequence has no repeat within a quarter of their stretch are left
    out, until no stretch gets shorter.
    """
    if len(words) < MIN_WORDS:
        return []
    mixed = words[WINDOW - 1:].copy()
    for i in range(WINDOW - 1):
        mixed = mixed * np.int64(0x5851F42D4C957F2D) + words[i:len(mixed) + i]
    order = np.argsort(mixed, kind="stable")
    same = mixed[order[1:]] == mixed[order[:-1]]
    apart = np.where(same, np.diff(order), len(words))
    nearest = np.full(len(mixed), len(words))
    nearest[order[:-1]] = apart
    nearest[order[1:]] = np.minimum(nearest[order[1:]], apart)
    places = np.flatnonzero(nearest * MIN_PERIODS <= len(words))
    while len(places):
        cuts = np.flatnonzero(np.diff(places) > 1) + 1
        first, last = places[np.r_[0, cuts]], places[np.r_[cuts - 1, len(places) - 1]]
        length = last - first + WINDOW
        stays = nearest[places] * MIN_PERIODS <= np.repeat(length, last - first + 1)
        stays &= np.repeat(length >= MIN_WORDS, last - first + 1)
        if stays.all():
            return list(zip(first.tolist(), (first + length).tolist()))
        places = places[stays]
    return []


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """All runs of a text's words as (start, length, period), by start, then period."""
    runs = []
    # Equal words have equal hashes; a chance match only makes a stretch longer than it need be.
    for start, end in repeating_stretches(np.fromiter(map(hash, words), np.int64, len(words))):
        number = {word: i for i, word in enumerate(dict.fromkeys(words[start:end]))}
        runs += [(start + s, length, period)
                 for s, length, period in tree_runs([number[w] for w in words[start:end]])]
    return runs


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run contains after its first period."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(change[:-1].cumsum() == 0)]


def collapse_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` as struct `row`, with `runs` and `collapsed_text`, which has each run's first period only.

    Words are what ASCII white space separates; `collapsed_text` has single spaces between them. A text
    that is null or has no words has no runs and collapses to the empty text. Whole texts are searched,
    one at a time; a stretch of repeats takes some hundred bytes of memory a word while it is.
    """
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch:
                words = (text or "").encode().split()
                runs = find_runs(words)
                found.append(([dict(zip(("start", "length", "period"), run)) for run in runs],
                              b" ".join(without_repeats(words, runs)).decode()))
            yield pd.DataFrame(found, columns=["runs", "collapsed_text"])

    searched = F.pandas_udf(search, RESULT)
    return docs.select(F.struct("*").alias("row"), searched(text_col).alias("found")).select("row", "found.*")


def describe_runs(docs: DataFrame) -> DataFrame:
    """For each of `docs` (doc_id, text) its number of runs, the longest one, and digests.

    Of runs of equal length the first is described, then the one with the shortest period; without
    runs it is null. `runs_sha256` is taken over a line `start,length,period` for each run,
    `collapsed_sha256` over the collapsed text.
    """
    longest = F.array_min(F.transform("runs", lambda run: F.struct(
        (-run["length"]).alias("shortness"), run["start"].alias("start"), run["period"].alias("period"))))
    lines = F.transform("runs", lambda run: F.concat_ws(
        ",", run["start"], run["length"], F.concat(run["period"].cast("string"), F.lit("\n"))))
    length = -F.col("longest.shortness")
    return collapse_runs(docs.select("doc_id", "text")).withColumn("longest", longest).select(
        "row.doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", length.alias("length"),
        "longest.period", F.floor(1000 * length / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
