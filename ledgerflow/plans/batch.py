"""Drop zone batch ingest: every pending statement file into the per-account raw tables.

    list -> header layouts -> quarantine -> tokenize + align -> type + fingerprint
         -> staging (lineage cut) -> required check -> tag against history -> raw tables
         -> rejects, manifest -> merchant refresh

One run is one `load_id`. All accounts go through one pass over the records; tagging needs one
grouped minimum per fingerprint and one join on the unique record key. A replay of the same run
overwrites its own partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.ingest import (MONTH_RULE, kept_records, rejected_records,
                                         tag_against_history, with_values, without_configured)
from ledgerflow.operators.records import (data_records, expected_layouts, file_headers,
                                          file_plan, header_names, layout_widths,
                                          layouts_frame, tokenize_width)
from ledgerflow.plans.store import LedgerStore
from ledgerflow.sources.dropzone import dropzone_scan, file_name
from ledgerflow.sources.files import assemble_records, read_lines, to_tables
from ledgerflow.spec import AccountSpecs

ORDER = ["arrived_at", "source_file", "record_no"]
RECORD_KEY = ["source_file", "record_no"]


@dataclass
class IngestRun:
    store: LedgerStore
    load_id: int
    plan: DataFrame
    staged: DataFrame


@dataclass
class FilePlan:
    plan: DataFrame
    width: int
    shape: object


def plan_files(spark: SparkSession, store: LedgerStore, files: DataFrame,
               specs: AccountSpecs, load_id: int) -> FilePlan:
    """Header layouts and accept/reject decisions for listed files; freezes new layouts.

    The plan has one row per file and is written to the store.
    """
    headers = file_headers(files, specs).persist()
    width = tokenize_width(headers)
    names = header_names(headers, specs, width).persist()
    layouts = expected_layouts(names, specs, frozen=store.layouts())
    store.save_layouts(layouts)
    plan = store.write_stage(file_plan(names, layouts_frame(spark, layouts)), "plans", load_id)
    names.unpersist()
    headers.unpersist()
    return FilePlan(plan, width, layout_widths(layouts))


def stage_records(store: LedgerStore, lines: DataFrame, fp: FilePlan, load_id: int,
                  time_mode: str = MONTH_RULE) -> DataFrame:
    """Tokenizes, aligns, types and fingerprints every record once, and writes the result."""
    records = with_values(data_records(lines, fp.plan, fp.width, fp.shape.stored), fp.shape,
                          time_mode)
    cols = ["account", "source_file", "record_no", "arrived_at", "accepted", "blank", "values",
            "unique_hash", "missing_required"]
    return store.write_stage(records.select(*cols), "staging", load_id)


def append_raw(store: LedgerStore, staged: DataFrame, load_id: int,
               created: Column | None = None, ignoring: AccountSpecs | None = None) -> None:
    """Appends this run's kept records to the raw tables, tagged against all earlier runs.

    With `ignoring`, records whose fingerprints these specs list are left out.
    """
    batch = kept_records(staged)
    if ignoring:
        batch = without_configured(batch, ignoring)
    tagged = tag_against_history(batch, store.known_prints(batch, load_id), ORDER, RECORD_KEY)
    stamp = created if created is not None else F.unix_seconds(F.current_timestamp())
    store.write_raw(tagged.select(
        F.lit(load_id).cast("bigint").alias("load_id"), "source_file", "record_no",
        "arrived_at", "unique_hash", "Tags", stamp.cast("bigint").alias("created"), "values",
        "account"))
    store.write_prints(load_id)


def write_rejects(store: LedgerStore, staged: DataFrame, load_id: int) -> None:
    rejects = rejected_records(staged).select(
        "account", "source_file", "record_no", "unique_hash",
        F.array_join("missing_required", ",").alias("missing_columns"),
        F.lit(load_id).cast("bigint").alias("load_id"))
    store.write_load_table(rejects, "rejects")


def write_quarantine(store: LedgerStore, plan: DataFrame, load_id: int) -> None:
    bad = plan.where(~F.col("accepted")).select(
        "path", "account", "signature",
        F.concat(F.lit("columns differ from the account's: expected "),
                 F.array_join("stored", ","), F.lit("; found "), F.col("signature")
                 ).alias("reason"),
        F.lit(load_id).cast("bigint").alias("load_id"))
    store.write_load_table(bad, "quarantine")


def archived_name(account: Column, path: Column, loaded_at: Column) -> Column:
    """'<account>/<YYYYmmddHHMMSS>_<file name>': where a loaded file is filed away."""
    return F.concat(account, F.lit("/"), F.date_format(loaded_at, "yyyyMMddHHmmss"), F.lit("_"),
                    file_name(path))


def write_manifest(store: LedgerStore, plan: DataFrame, staged: DataFrame, load_id: int,
                   loaded_at: Column | None = None) -> DataFrame:
    """One row per listed file: loaded or failed, where it was archived, and its row counts."""
    kept = store.load_rows(load_id).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_kept"),
        F.count(F.when(F.col("Tags") == "duplicate", 1)).alias("rows_duplicate"))
    rejected = (staged.where(F.col("accepted") & (F.col("blank") | (F.size("missing_required") > 0)))
                .groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_rejected")))
    at = loaded_at if loaded_at is not None else F.current_timestamp()
    status = F.when(F.col("accepted"), F.lit("loaded")).otherwise(F.lit("failed"))
    manifest = (plan.select("path", "account", "accepted")
                .join(kept.withColumnRenamed("source_file", "path"), "path", "left")
                .join(rejected.withColumnRenamed("source_file", "path"), "path", "left")
                .select("path", "account", status.alias("status"),
                        F.when(F.col("accepted"), archived_name(F.col("account"), F.col("path"), at)
                               ).alias("archived_name"),
                        F.coalesce("rows_kept", F.lit(0)).cast("bigint").alias("rows_kept"),
                        F.coalesce("rows_duplicate", F.lit(0)).cast("bigint").alias("rows_duplicate"),
                        F.when(F.col("accepted"), F.coalesce("rows_rejected", F.lit(0)))
                        .otherwise(0).cast("bigint").alias("rows_rejected"),
                        F.lit(load_id).cast("bigint").alias("load_id")))
    store.write_load_table(manifest, "manifest")
    return store.load_manifest(load_id)


def summarize(manifest: DataFrame) -> DataFrame:
    """Per account folder: files loaded and rejected, rows kept, duplicate and rejected."""
    return manifest.groupBy("account").agg(
        F.count(F.when(F.col("status") == "loaded", 1)).cast("bigint").alias("files_loaded"),
        F.count(F.when(F.col("status") == "failed", 1)).cast("bigint").alias("files_rejected"),
        F.sum("rows_kept").cast("bigint").alias("rows_kept"),
        F.sum("rows_duplicate").cast("bigint").alias("rows_duplicate"),
        F.sum("rows_rejected").cast("bigint").alias("rows_rejected"))


def ingest(spark: SparkSession, store: LedgerStore, files: DataFrame, lines: DataFrame,
           specs: AccountSpecs | None = None, root: str = "dropzone",
           time_mode: str = MONTH_RULE, load_id: int | None = None,
           created: Column | None = None, skip_ignored: bool = False) -> IngestRun:
    """Loads every listed statement file into the store as one run.

    `skip_ignored` leaves out the records whose fingerprints the specs list as ones to ignore.
    """
    specs = specs or AccountSpecs.default()
    listed = dropzone_scan(files, root)
    load_id = load_id if load_id is not None else store.load_id()
    fp = plan_files(spark, store, listed, specs, load_id)
    staged = stage_records(store, lines, fp, load_id, time_mode)
    append_raw(store, staged, load_id, created, specs if skip_ignored else None)
    write_rejects(store, staged, load_id)
    write_quarantine(store, fp.plan, load_id)
    return IngestRun(store, load_id, fp.plan, staged)


def batch_ingest(spark: SparkSession, store: LedgerStore, files: DataFrame, lines: DataFrame,
                 merchants: DataFrame | None = None, specs: AccountSpecs | None = None,
                 root: str = "dropzone", refresh: bool = True, load_id: int | None = None,
                 skip_ignored: bool = False) -> DataFrame:
    """The service's startup job: ingest all pending files, write the manifest, then refresh
    the merchant dimension once every file is in. Returns the per-account summary."""
    from ledgerflow.operators.merchants import refresh_dimension

    run = ingest(spark, store, files, lines, specs, root, load_id=load_id, skip_ignored=skip_ignored)
    manifest = write_manifest(store, run.plan, run.staged, run.load_id)
    if refresh:
        refresh_dimension(store, merchants)
    return summarize(manifest)


def folder_tables(store: LedgerStore, lines: DataFrame, root: str, specs: AccountSpecs | None,
                  load_id: int) -> tuple[DataFrame, DataFrame]:
    """The drop zone's two tables (files, lines) from the text lines of its files.

    A load reads both several times, so they are written to the store. Unlike cached tables, they have as
    few partitions as their size needs, which decides how long a small load takes.
    """
    records = store.write_whole(assemble_records(lines), "texts", load_id)
    files, lines = to_tables(records, root, specs)
    return store.write_whole(files, "listed", load_id), lines


def load_folder(spark: SparkSession, store: LedgerStore, root: str, merchants: DataFrame | None = None,
                specs: AccountSpecs | None = None, refresh: bool = True, load_id: int | None = None,
                skip_ignored: bool = False) -> DataFrame:
    """Loads all statement files of the folder `root` as one run; returns the summary by account."""
    load_id = load_id if load_id is not None else store.load_id()
    files, lines = folder_tables(store, read_lines(spark, root), root, specs, load_id)
    return batch_ingest(spark, store, files, lines, merchants, specs,
                        root.rstrip("/").rsplit("/", 1)[-1], refresh, load_id, skip_ignored)
