"""Language identification by rank-order profiles.

A profile is the list of a text's most frequent character n-grams (one to three letters, with word
ends), most frequent first. A document gets the language whose profile is nearest by out-of-place
distance: the sum, over the document's n-grams, of how far each one's rank is from its rank in the
language's profile, where an absent one counts as far as possible.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE_SIZE = 400
UNKNOWN = "und"
PORTION_CHARS = 1_000_000  # characters whose n-grams are counted at once, which bounds a task's memory
CODE_BITS = 21  # a code point; three of them fit in a long


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The lower-case letter of each code point, or 0 where it is no letter."""
    return np.array([(ord(low) if len(low := c.lower()) == 1 else ord(c)) if c.isalpha() else 0
                     for c in map(chr, range(sys.maxunicode + 1))], np.int64)


def ngrams(text: str) -> np.ndarray:
    """Codes of all n-grams of up to three characters within a word and its two ends."""
    letters = _letters()[np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32)]
    inner = letters > 0
    two = (letters[:-1] << CODE_BITS | letters[1:])[inner[:-1] | inner[1:]]
    three = letters[:-2] << 2 * CODE_BITS | letters[1:-1] << CODE_BITS | letters[2:]
    # Single letters, pairs (negative) and triples (bit 62 set) never share a code: letters lie
    # below code point 2 ** 18.
    return np.concatenate([letters[inner], -1 - two, three[inner[1:-1]] | np.int64(1) << 62])


def profile(codes: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The most frequent codes, most frequent first, ties by code."""
    found, counts = np.unique(codes, return_counts=True)
    if len(found) > size:  # keeps all that tie with the last one for the sort below
        common = counts >= np.partition(counts, -size)[-size]
        found, counts = found[common], counts[common]
    return found[np.lexsort((found, -counts))][:size]


def learn_profiles(docs: DataFrame, lang_col: str = "lang", text_col: str = "text",
                   size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """The profile of each language over all rows of `docs` with a language and a text.

    N-grams are counted within tasks and summed up by Spark; only the profiles, `size` numbers for
    each language, reach the driver.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            portion = batch["text"].str.len().cumsum() // PORTION_CHARS
            for (lang, _), texts in batch.groupby(["lang", portion])["text"]:
                codes, counts = np.unique(np.concatenate([ngrams(t) for t in texts]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "code": codes, "count": counts})

    ranked = Window.partitionBy("lang").orderBy(F.desc("total"), "code")
    rows = (docs.selectExpr(f"`{lang_col}` lang", f"`{text_col}` text").where("lang IS NOT NULL AND text IS NOT NULL")
            .mapInPandas(count, "lang string, code long, count long")
            .groupBy("lang", "code").agg(F.sum("count").alias("total"))
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= size)
            .select("lang", "code", "rank").toPandas())
    return {lang: found.sort_values("rank")["code"].to_numpy() for lang, found in sorted(rows.groupby("lang"))}


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """`docs` as struct `row`, with lang_pred and score (0 to 1: how near the profile is).

    Whole texts are used. A text that is null or has no letters gets `und` and 0, as does every
    text if no language was learned. Ties go to the language first in alphabetical order.
    """
    names = sorted(profiles)
    codes = np.concatenate([np.zeros(0, np.int64), *(profiles[n] for n in names)])
    every = np.unique(codes)
    # ranks[i, j]: rank of n-gram i in language j; absent ones are PROFILE_SIZE away from any rank.
    ranks = np.full((len(every) + 1, len(names)), -1)
    for j, name in enumerate(names):
        ranks[np.searchsorted(every, profiles[name]), j] = np.arange(len(profiles[name]))

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch:
                own = profile(ngrams(text)) if text else every[:0]
                if not len(own) or not names:
                    found.append((UNKNOWN, 0.0))
                    continue
                at = np.searchsorted(every, own)
                at[every[np.minimum(at, len(every) - 1)] != own] = len(every)
                theirs = ranks[at]
                apart = np.abs(theirs - np.arange(len(own))[:, None])
                distance = np.where(theirs < 0, PROFILE_SIZE, apart).sum(0)
                best = int(distance.argmin())
                found.append((names[best], 1 - distance[best] / (PROFILE_SIZE * len(own))))
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    predicted = F.pandas_udf(predict, "lang_pred string, score double")
    return docs.select(F.struct("*").alias("row"), predicted(text_col).alias("found")).select("row", "found.*")
