import os

from pyspark.sql import functions as F

from ledgerflow.llm.language_id import identify_languages, learn_profiles


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    fitted = learn_profiles(docs.where("doc_id % 2 = 0"))
    found = identify_languages(docs.where("doc_id % 2 = 1"), fitted)
    right = found.select(F.avg((F.col("lang_pred") == F.col("row.lang")).cast("int")), F.min("score"), F.max("score")).first()
    assert right[0] >= 0.98 and 0 <= right[1] <= right[2] <= 1


def test_odd_texts(table):
    learned = learn_profiles(table([("xx", "aaa bbb " * 50), ("yy", "ccc ddd"), ("zz", None), (None, "eee"), ("yy", "")],
                                   "lang string, text string"))
    assert sorted(learned) == ["xx", "yy"]
    rows = table([(None, 1), ("", 2), ("12 -- 7", 3), ("AAA bbb", 4), ("ddd " * 50_000, 5)], "text string, lang_pred int")
    found = {r.row.lang_pred: (r.lang_pred, r.score) for r in identify_languages(rows, learned).collect()}
    assert [found[i][0] for i in range(1, 6)] == ["und", "und", "und", "xx", "yy"]
    assert found[1][1] == 0
    assert {r.lang_pred for r in identify_languages(rows, {}).collect()} == {"und"}
