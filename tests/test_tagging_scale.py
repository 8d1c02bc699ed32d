"""How much a load moves and writes to tag its duplicates."""

import os

from dropzone_tables import drop_zone
from pyspark.sql import functions as F

from ledgerflow.operators.ingest import tag_against_history
from ledgerflow.plans import batch
from ledgerflow.plans.store import LedgerStore, new_store_root

CARD = "Date,Description,Amount,Extended Details,Category\n"


def test_tags_reach_records_of_large_files_without_moving_them(spark):
    # Made-up records: 100,000 in one file and three in another, every seventh a repeat.
    rows = (spark.range(1, 100_001).select(F.lit("big.csv").alias("source_file"), F.col("id").alias("record_no"))
            .unionByName(spark.range(1, 4).select(F.lit("small.csv").alias("source_file"), F.col("id").alias("record_no"))))
    number = F.when(F.col("record_no") % 7 == 0, F.col("record_no") - 1).otherwise(F.col("record_no"))
    rows = rows.withColumns({"account": F.lit("card"), "unique_hash": F.sha2(number.cast("string"), 256), "wide": F.lit("x")})
    history = rows.where("source_file = 'small.csv' AND record_no = 2").select("account", "unique_hash")
    tagged = tag_against_history(rows, history, ["source_file"], ["source_file", "record_no"])
    wrong = tagged.where(F.col("Tags") != F.when((F.col("source_file") == "small.csv") | (F.col("record_no") % 7 == 0)
                                                | (F.col("record_no") == 2), "duplicate").otherwise(""))
    assert tagged.count() == 100_003 and wrong.count() == 0
    exchanges = [line for line in tagged._jdf.queryExecution().executedPlan().toString().splitlines()
                 if "Exchange hashpartitioning(source_file" in line]
    assert all("_bucket" in line for line in exchanges)


def test_a_small_load_writes_few_files(spark):
    store = LedgerStore(spark, new_store_root(spark, "few"))
    rows = [f"01/01/2024,SHOP {i},{i}.00,,Food" for i in range(300)]
    batch.ingest(spark, store, *drop_zone(spark, {"dropzone/amexcc/a.csv": CARD + "\n".join(rows)}))
    written = [f for _, _, files in os.walk(store.path("prints")) for f in files if f.endswith(".parquet")]
    assert len(written) <= 16
