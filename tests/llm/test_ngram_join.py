import random
from collections import Counter

import pytest

from ledgerflow.llm import ngram_join
from ledgerflow.llm.ngram_join import choose_bands, drop_near_duplicates, near_duplicates


def brute_force(rows):
    """{id: (class, links)} from all pairs of texts."""
    sets = {}
    for key, text in rows:
        words = (text or "").lower().split()
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links, parent = Counter(), {key: key for key in sets}

    def root(key):
        while parent[key] != key:
            key = parent[key]
        return key

    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {key: (root(key), links[key]) for key in sets}


def near_copies():
    rng = random.Random(4)
    rows = [(0, None), (1, ""), (2, "few words"), (3, "Few  words"), (4, "one"), (5, "x " * 3000)]
    for family in range(12):
        text = [f"w{rng.randrange(10_000)}" for _ in range(120)]
        for _ in range(60 if family == 0 else 6):
            changed = list(text)
            for _ in range(rng.randrange(4)):
                changed[rng.randrange(120)] = f"w{rng.randrange(10_000)}"
            rows.append((len(rows), " ".join(changed)))
    return rows


def test_bands_reach_the_recall():
    bands, rows = choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.999


@pytest.mark.parametrize("block", [1000, 7])  # whole families in a task, and families dealt over many
def test_matches_all_pairs(table, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK_DOCS", block)
    rows = near_copies()
    found = near_duplicates(table([(*r, "c") for r in rows], "doc_id long, text string, component string")).collect()
    assert {r.doc_id: (r.class_id, r.links) for r in found} == brute_force(rows)
    assert len(found) == len(rows)


def test_links_count_once_if_blocks_stay_empty(table, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", 100)  # two blocks or more for each family of two or three
    rng = random.Random(8)
    rows = []
    for family in range(12):
        text = [f"w{rng.randrange(10_000)}" for _ in range(90)]
        rows += [(len(rows) + i, " ".join([*text, f"end{i}"])) for i in range(2 + family % 2)]
    found = near_duplicates(table(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.class_id, r.links) for r in found} == brute_force(rows)


def test_one_of_each_class_stays(table):
    rows = near_copies()
    left = drop_near_duplicates(table([*rows, (None, rows[-1][1])], "doc_id long, text string")).collect()
    classes = {c for c, _ in brute_force(rows).values()}
    assert {r.doc_id for r in left} == classes | {None}
    assert near_duplicates(table([], "doc_id long, text string")).count() == 0
