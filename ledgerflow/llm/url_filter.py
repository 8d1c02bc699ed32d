"""URL verdicts: explicit rules first, then logistic regression on host and path.

The model sees hashed character n-grams of the host and the path. It is trained from a small
labelled table of URLs that lies beside this module.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from importlib import resources

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
BUCKETS = 1 << 16
NGRAMS = (3, 4, 5)
#: URLs are blocked from this chance on. Ordinary pages are far more common than unwanted ones.
MIN_CHANCE = 0.6

#: Host and path beginnings with their verdict.
RULES = (("net", "/", BLOCK), ("example.net", "/en/", ALLOW), ("example.com", "/de/", BLOCK), ("org", "/fr/", ALLOW))


def labelled_urls() -> list[tuple[str, str, int]]:
    """(host, path, 1 if unwanted) of the table `labelled_urls.csv`: ordinary sites of many kinds, and sites
    for gambling, sex, pills, piracy, advertising and spam."""
    table = resources.files(__package__).joinpath("labelled_urls.csv").read_text().splitlines()[1:]
    rows = [re.fullmatch(r"\w+://([^/?#]*)([^?#]*).*,([01])", line).groups() for line in table]
    return [(host, path, int(unwanted)) for host, path, unwanted in rows]


def _features(host: str, path: str) -> np.ndarray:
    """Buckets of the different n-grams of host and path, each told apart by where it stands.

    The host's ending, such as `com`, says little about a site and is left out.
    """
    host = host.rpartition(".")[0] or host
    found = {f"{where}{text[i:i + n]}" for where, text in (("h", f".{host}."), ("p", path))
             for n in NGRAMS for i in range(len(text) - n + 1)}
    return np.array([zlib.crc32(x.encode("utf-8", "replace")) % BUCKETS for x in found], np.int64)


@lru_cache(maxsize=1)
def fit_url_model(rows: tuple[tuple[str, str, int], ...] | None = None, steps: int = 200, rate: float = 0.2,
                  shrink: float = 1e-4) -> np.ndarray:
    """Weights by bucket from labelled (host, path, unwanted); the last one is the intercept."""
    hosts, paths, labels = zip(*(rows or labelled_urls()))
    features = [_features(h, p) for h, p in zip(hosts, paths)]
    sizes = np.array([len(f) for f in features])
    rows, at, y = np.repeat(np.arange(len(sizes)), sizes), np.concatenate(features), np.array(labels)
    values = 1 / np.sqrt(sizes[rows])
    balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean())) / len(y)
    weights, squares = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-8)
    for _ in range(steps):
        score = np.bincount(rows, values * weights[at], len(y)) + weights[-1]
        miss = (y - 1 / (1 + np.exp(-score))) * balance
        gradient = np.append(np.bincount(at, values * miss[rows], BUCKETS), miss.sum()) - shrink * weights
        squares += gradient ** 2
        weights += rate * gradient / np.sqrt(squares)
    return weights


def block_chance(host: str, path: str, weights: np.ndarray) -> float:
    """The model's probability that a URL is unwanted; 0 if it has no host."""
    at = _features(host, path)
    if not host or not len(at):
        return 0.0
    return float(1 / (1 + np.exp(-np.clip(weights[at].sum() / np.sqrt(len(at)) + weights[-1], -30, 30))))


def host_and_path(url):
    """Host (A-Z lower-cased) and path; both empty if the URL is null or has no `://`."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def matching_rule(host, path, rules=RULES):
    """The longest fitting rule as struct (rule, verdict), or null. `rules` is a short list."""
    ordered = sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))
    return F.coalesce(*[
        F.when(((host == name) | host.endswith("." + name)) & path.startswith(start),
               F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")))
        for name, start, verdict in ordered])


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules=RULES) -> DataFrame:
    """Per row of `pages`: id, host, path, rule, verdict, and block_chance by the model.

    A fitting rule decides; otherwise the model does. A URL without a host is allowed unless a rule
    fits. Rows are judged one by one, so repeated rows get equal verdicts.
    """
    weights = pages.sparkSession.sparkContext.broadcast(fit_url_model())  # one weight per bucket: 0.5 MB

    @F.pandas_udf("double")
    def chance(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for hosts, paths in parts:
            yield pd.Series([block_chance(h, p, weights.value) for h, p in zip(hosts, paths)], dtype=float)

    host, path = host_and_path(F.col("url"))
    return (pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
            .select("id", host.alias("host"), path.alias("path"))
            .withColumn("fits", matching_rule(F.col("host"), F.col("path"), rules))
            .withColumn("block_chance", chance("host", "path"))
            .select(F.col("id").alias(id_col), "host", "path", F.col("fits.rule").alias("rule"),
                    F.coalesce("fits.verdict", F.when(F.col("block_chance") >= MIN_CHANCE, BLOCK).otherwise(ALLOW))
                    .alias("verdict"), "block_chance"))
