"""Loading quarantined statement files whose column names are only written differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import normalize_whitespace
from ledgerflow.operators.records import layout_widths, named
from ledgerflow.plans.batch import FilePlan, append_raw, stage_records, write_manifest, write_quarantine, write_rejects
from ledgerflow.plans.store import LedgerStore


def plain_name(name: Column) -> Column:
    """A column name without the differences that don't count: case and white space."""
    return F.lower(normalize_whitespace(name))


def renamed_columns(rejected: DataFrame) -> DataFrame:
    """File plans with `accepted` where the file's names match the account's one to one, `positions` by
    these matches, and the names that have to change: `found_names` and, in the same order, `expected_names`."""
    own, stored = (F.transform(names, plain_name) for names in (named(F.col("names")), F.col("stored")))
    fits = ((F.size(own) == F.size(stored)) & (F.size(F.array_distinct(own)) == F.size(own))
            & (F.array_sort(own) == F.array_sort(stored)))
    plans = rejected.withColumn("accepted", F.coalesce(fits, F.lit(False))).withColumn("plain", F.transform("stored", plain_name))
    changes = F.filter(F.transform(named(F.col("headings")), lambda name: F.struct(
        name.alias("found"), F.get("stored", F.array_position("plain", plain_name(name)).cast("int") - 1).alias("expected"))),
        lambda change: F.col("accepted") & (change["found"] != change["expected"]))
    positions = F.transform("plain", lambda name: F.array_position(F.transform("names", plain_name), name).cast("int"))
    return (plans.withColumn("positions", positions).withColumn("changes", changes)
            .withColumn("found_names", F.col("changes.found")).withColumn("expected_names", F.col("changes.expected"))
            .drop("plain", "changes"))


def repair_quarantined(store: LedgerStore, lines: DataFrame) -> DataFrame:
    """Loads the quarantined files that fit but for case and white space in their names, as one load.

    `lines` are the records of all files. Returns one row for each file that was in quarantine: path,
    account, status, found_names, expected_names and its row counts. The others stay in quarantine. Once
    loaded, a file is no longer among them, so doing it again adds no rows.
    """
    plans = store.file_plans()
    last = plans.groupBy("path").agg(F.max("load_id").alias("load_id"))
    load_id = store.load_id()
    plan = store.write_stage(renamed_columns(
        plans.join(last, ["path", "load_id"]).where(~F.col("accepted")).drop("load_id")), "plans", load_id)
    width = plan.agg(F.max("n_fields")).first()[0]
    staged = stage_records(store, lines, FilePlan(plan, width or 1, layout_widths(store.layouts())), load_id)
    append_raw(store, staged, load_id)
    write_rejects(store, staged, load_id)
    write_quarantine(store, plan, load_id)
    manifest = write_manifest(store, plan, staged, load_id)
    return manifest.join(plan.select("path", "found_names", "expected_names"), "path").select(
        "path", "account", "status", "found_names", "expected_names", "rows_kept", "rows_duplicate", "rows_rejected")
