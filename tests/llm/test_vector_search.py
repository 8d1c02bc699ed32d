import numpy as np
from pyspark.sql import functions as F

from ledgerflow.llm.vector_search import search_vectors

SCHEMA = "vec_id long, embedding array<float>, part string"


def search(df):
    return {(r.query_id, r.rank): (r.vec_id, r.score) for r in search_vectors(df, F.col("vec_id") % 20 == 0).collect()}


def test_recall_against_all_pairs(table):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(60, 16))[rng.integers(60, size=3000)] + 0.4 * rng.normal(size=(3000, 16))).astype("f4")
    vectors[2000:2600] = vectors[7]  # one very common vector
    found = search(table([(i, v.tolist(), "p") for i, v in enumerate(vectors)], SCHEMA))
    assert len(found) == 150 * 20
    exact, hits = vectors.astype(float), 0
    for query in range(0, 3000, 20):
        scores = (exact * exact[query]).sum(1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:20]
        own = [found[query, rank] for rank in range(1, 21)]
        assert own == sorted(own, key=lambda x: (-x[1], x[0]))
        assert all(score == scores[key] for key, score in own)
        hits += len(set(best) & {key for key, _ in own})
    assert hits / (150 * 20) >= 0.9


def test_odd_vectors_take_no_part(table):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [2.0, 5.0]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]),
            (6, [inf, 1.0]), (7, [None, 1.0]), (None, [9.0, 9.0]), (20, [0.0, 0.0]), (8, [-1.0, 0.0]), (8, [-1.0, 0.0])]
    found = search(table([(*r, None) for r in rows], SCHEMA))
    assert found == {(0, 1): (1, 2.0), (0, 2): (2, 2.0), (0, 3): (8, -1.0)}
    assert search(table([], SCHEMA)) == {}
