"""What later loads and refreshes read of earlier ones."""

from dropzone_tables import drop_zone
from pyspark.sql import functions as F
from ledgerflow.plans import batch
from ledgerflow.plans.ledger import all_transactions
from ledgerflow.plans.store import RAW_SCHEMA, LedgerStore, new_store_root

CARD = "Date,Description,Amount,Extended Details,Category\n"
SHOP = "Order Date,Product Name,Total Owed,Purchase Order Number,Order ID\n"


def load(spark, store, files):
    """Loads made-up files as one run."""
    return batch.ingest(spark, store, *drop_zone(spark, files)).load_id


def test_a_small_load_reads_only_the_prefixes_it_has(spark):
    store = LedgerStore(spark, new_store_root(spark, "prints"))
    rows = [f"01/01/2024,SHOP {i},{i}.00,,Food" for i in range(300)]
    load(spark, store, {"dropzone/amexcc/a.csv": CARD + "\n".join(rows)})
    second = load(spark, store, {"dropzone/amexcc/b.csv": CARD + "\n".join([rows[7], "01/02/2024,NEW,1.00,,"])})
    added = store.raw_rows().where(F.col("load_id") == second)
    assert [r.Tags for r in added.orderBy("record_no").collect()] == ["duplicate", ""]
    known = store.known_prints(added, second)
    assert "dynamicpruning" in known._jdf.queryExecution().toString()
    wanted = {r.unique_hash[:2] for r in added.collect()}
    assert {r.unique_hash[:2] for r in known.collect()} <= wanted
    assert store.raw_rows().where("Tags = ''").count() == spark.read.parquet(store.path("prints")).count() == 301


def test_later_loads_find_fingerprints_in_few_files(spark):
    store = LedgerStore(spark, new_store_root(spark, "merged"))
    # Made-up rows: 17 loads with 40 fingerprints each.
    rows = spark.range(17 * 40).select((F.col("id") % 17 + 1).alias("load_id"), F.lit("card").alias("account"),
                                       F.sha2(F.col("id").cast("string"), 256).alias("unique_hash"), F.lit("").alias("Tags"))
    missing = {f.name: F.lit(None).cast(f.dataType) for f in RAW_SCHEMA.fields if f.name not in rows.columns}
    rows = rows.withColumns(missing).persist()
    store.write_raw(rows)
    store.write_prints(*range(1, 18))
    known = store.known_prints(rows, 18)
    assert sorted(map(tuple, known.collect())) == sorted(map(tuple, rows.select("account", "unique_hash").collect()))
    assert len(known.inputFiles()) <= 32
    assert store.known_prints(rows, 17).count() == 16 * 40 and store.known_prints(rows, 16).count() == 15 * 40
    # A load that is written again changes what was merged.
    store.write_raw(rows.where("load_id = 3").limit(1))
    store.write_prints(3)
    assert store.known_prints(rows, 18).count() == 16 * 40 + 1
