import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.quality import fit_ordinal, fit_quality, grade, rate_documents


def test_held_out_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(tables, f"{t}.parquet")) for t in ("documents", "labels"))
    model = fit_quality(docs, labels.where("doc_id % 4 <> 1"))
    rated = rate_documents(docs.where("doc_id % 4 = 1"), model)
    kept = {r.grade: r.kept for r in rated.join(labels, F.col("row.doc_id") == labels.doc_id)
            .groupBy(grade(F.col("quality"), F.col("toxic")).alias("grade"))
            .agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[2] >= 0.98 and kept[1] <= 0.1 and kept[0] <= 0.1
    assert model.thresholds[0] <= model.thresholds[1]


@pytest.mark.parametrize("rated, fitted", [("sf0.01", "true"), ("sf0.1", "doc_id % 4 <> 1")])
def test_harmful_texts_go_however_few_are_rated(spark, rated, fitted):
    def read(tables, name):
        return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], tables, f"{name}.parquet"))

    labels = read("sf0.1", "labels")
    model = fit_quality(read(rated, "documents"), read(rated, "labels").where(fitted))
    found = rate_documents(read("sf0.1", "documents").where("doc_id % 4 = 1"), model)
    kept = {r.toxic: r.kept for r in found.join(labels.where("quality = 1"), F.col("row.doc_id") == labels.doc_id)
            .groupBy("toxic").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] <= 0.3 and kept[0] >= 0.98


def test_fit_is_the_most_likely_one():
    """Compared with the likelihood written out for one row at a time."""
    rng = np.random.default_rng(3)
    values = rng.integers(0, 2, (300, 3)).astype(float)
    grades = np.clip(np.round(1 + values @ [1.0, -1.0, 0.0] + rng.normal(0, 0.7, 300)), 0, 2).astype(int)
    model = fit_ordinal([(np.arange(3), row) for row in values], grades, min_errors=0, steps=3000)

    def likelihood(weights, thresholds):
        total = 0
        for row, found in zip(values, grades):
            score = sum(w * v for w, v in zip(weights, row))
            tails = [1, *(1 / (1 + math.exp(t - score)) for t in thresholds), 0]
            total += math.log(tails[found] - tails[found + 1])
        return total / len(grades) - 1e-3 / 2 * sum(w * w for w in weights)

    best = likelihood(model.weights[:3], model.thresholds)
    for i in range(5):
        for step in (-0.1, 0.1):
            other = np.concatenate([model.weights[:3], model.thresholds])
            other[i] += step
            assert likelihood(other[:3], other[3:]) < best


def test_odd_rows(table):
    docs = table([(1, None, 0), (2, "", 0), (3, "fine words", 0), (3, "fine words", 0), (None, "x " * 50_000, 0)],
                 "doc_id long, text string, kept int")
    for labels in ([], [(3, 1, None), (3, 0, 1), (None, 1, 0), (2, None, None)]):
        rated = rate_documents(docs, fit_quality(docs, table(labels, "doc_id long, quality int, toxic int"))).collect()
        assert len(rated) == 5
        assert all(not r.kept and r.expected_grade == 0 for r in rated if r.row.doc_id in (1, 2))
        assert all(0 <= r.p_good <= r.p_harmless <= 1 for r in rated)
