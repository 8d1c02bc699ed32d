import itertools
from collections import defaultdict

import numpy as np

from ledgerflow.llm.packing import best_boundaries, pack_documents


def padding(ends, levels, counts):
    return sum(n * min(e for e in ends if e >= level) for level, n in zip(levels, counts))


def test_boundaries_have_least_padding():
    random = np.random.default_rng(5)
    for _ in range(200):
        n, buckets = random.integers(1, 9), int(random.integers(1, 5))
        levels = np.sort(random.choice(60, n, replace=False)).astype(float)
        counts = random.integers(1, 9, n)
        best = min(padding([*ends, levels[-1]], levels, counts)
                   for ends in itertools.combinations(levels[:-1], min(buckets, n) - 1))
        found = best_boundaries(levels, counts, buckets)
        assert len(found) <= buckets and padding(found, levels, counts) == best


def test_every_document_is_packed_once_within_the_budget(table):
    rows = [(i, "word " * (i % 37), "n") for i in range(300)] + [(300, None, "n"), (301, "word " * 500, "n"),
                                                                (None, "two words", "n"), (5, "word " * 5, "n")]
    packed = pack_documents(table(rows, "doc_id long, text string, level string"), buckets=4, token_budget=200).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in packed) == sorted((r[0] is None, r[0] or 0) for r in rows)
    batches = defaultdict(list)
    for r in packed:
        assert r.n_tokens <= r.bucket_length
        batches[r.bucket_length, r.batch].append(r.slot)
    full = defaultdict(list)
    for (length, batch), slots in batches.items():
        assert sorted(slots) == list(range(len(slots)))
        assert len(slots) == 1 or len(slots) * length <= 200
        full[length].append((batch, len(slots)))
    for sizes in full.values():  # all batches but the last are equally full
        assert len({n for _, n in sorted(sizes)[:-1]}) <= 1


def test_empty_table(table):
    assert pack_documents(table([], "doc_id long, text string")).count() == 0
