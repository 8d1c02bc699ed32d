"""The ledger store: raw tables, their layouts, ingest records and merchant dimension versions.

Layout under one root folder (any Hadoop-compatible file system):

    raw/account=<a>/load_id=<n>/   raw rows of one ingest run, one partition per account
    prints/load_id=<n>/prefix=<p>/ fingerprints that a load brought first, by their first digit
    merged_prints/loads=<k>/first=<n>/prefix=<p>/   the same of k loads in a row, the first being n
    layouts/                       frozen stored columns per account
    loads/                         one row per load: its id and what it loaded
    plans/load_id=<n>/             one row per listed file: its columns, and whether it is accepted
    texts/load_id=<n>/             records put together from the lines of a folder's files
    listed/load_id=<n>/            those files with their header blocks
    staging/load_id=<n>/           parsed records of one run (lineage cut before tagging)
    rejects/load_id=<n>/           records skipped for a missing required value
    quarantine/load_id=<n>/        files whose columns differ from their account's
    manifest/load_id=<n>/          one row per listed file: status and row counts; written last
    archived/load_id=<n>/          loaded files that were moved out of the drop zone
    merchant/version=<v>/          merchant dimension snapshots
    merchant/_log/                 committed versions; readers only see committed ones
    enrichment/<job>/              names asked for, answers and calls of a live enrichment, by round
    <table>/version=<v>/           what the step after a merchant version worked out: merchants'
                                   categories, names asked for, replies, names filled

Each run writes only its own `load_id` partitions with dynamic overwrite, so a replayed run
replaces its partial output instead of adding to it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyarrow.fs import FileSelector, FileType
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators.ingest import DUPLICATE, typed_table
from ledgerflow.operators.records import LAYOUT_SCHEMA, AccountLayout
from ledgerflow.sources.dropzone import decoded_path, file_system

RAW_SCHEMA = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("record_no", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("unique_hash", T.StringType()),
    T.StructField("Tags", T.StringType()),
    T.StructField("created", T.LongType()),
    T.StructField("values", T.ArrayType(T.StringType())),
    T.StructField("account", T.StringType()),
])

LOAD_SCHEMA = T.StructType([T.StructField("load_id", T.LongType()),
                            T.StructField("source", T.StringType())])
PRINT_SCHEMA = T.StructType([
    T.StructField("account", T.StringType()),
    T.StructField("unique_hash", T.StringType()),
    T.StructField("prefix", T.StringType()),
    T.StructField("load_id", T.LongType()),
])
REJECT_SCHEMA = T.StructType([
    T.StructField("account", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("record_no", T.LongType()),
    T.StructField("unique_hash", T.StringType()),
    T.StructField("missing_columns", T.StringType()),
    T.StructField("load_id", T.LongType()),
])
MANIFEST_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("account", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("archived_name", T.StringType()),
    T.StructField("rows_kept", T.LongType()),
    T.StructField("rows_duplicate", T.LongType()),
    T.StructField("rows_rejected", T.LongType()),
    T.StructField("load_id", T.LongType()),
])
ARCHIVED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("found", T.BooleanType()),
    T.StructField("load_id", T.LongType()),
])
PLAN_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("account", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("headings", T.ArrayType(T.StringType())),
    T.StructField("names", T.ArrayType(T.StringType())),
    T.StructField("n_fields", T.IntegerType()),
    T.StructField("signature", T.StringType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("positions", T.ArrayType(T.IntegerType())),
    T.StructField("stored", T.ArrayType(T.StringType())),
    T.StructField("types", T.ArrayType(T.StringType())),
    T.StructField("hash_positions", T.ArrayType(T.IntegerType())),
    T.StructField("required_positions", T.ArrayType(T.IntegerType())),
    T.StructField("load_id", T.LongType()),
])
MERCHANT_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("load_id", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])
# Fingerprints are most of what a load writes. This halves them; Spark's usual method can't.
COMPRESSION = "zstd"
# How many loads in a row have their fingerprints merged, so that a later load finds them in few files.
MERGED_LOADS = (16, 256, 4096)
# What Spark reports for a table that no load has written rows to.
NOT_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")

MERCHANT_COLUMNS = ("merchant_id", "city", "region", "country", "phone_number", "url",
                    "category", "tx_category", "gpt_category")
MERCHANT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in MERCHANT_COLUMNS])


def hash_prefix(unique_hash: Column) -> Column:
    """The first of a fingerprint's hexadecimal digits, by which the table `prints` is partitioned.

    More digits would give every small load hundreds of tiny files.
    """
    return F.substring(unique_hash, 1, 1)


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    A local-mode session without the setting gets a fresh temporary folder, set for the rest
    of the session; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; it must name a shared folder")
        import tempfile

        root = tempfile.mkdtemp(prefix="ledgerflow-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_store_root(spark: SparkSession, name: str = "ledger") -> str:
    """A fresh store folder under the shared work root."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` written to a new folder under the shared work root, and read back."""
    path = new_store_root(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class LedgerStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._layouts: dict[str, AccountLayout] | None = None

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read(self, name: str, schema: T.StructType | None = None, part: str = "") -> DataFrame | None:
        """A table of the store; if it was never written, None or, with a schema, an empty table.

        With `part`, a folder in the table's, Spark lists only the files there, however many loads there were.
        """
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        try:
            return reader.option("basePath", self.path(name)).parquet(f"{self.path(name)}/{part}".rstrip("/"))
        except AnalysisException as error:
            if error.getCondition() not in NOT_WRITTEN:
                raise
            # The limit tells Spark that there are no rows, so that it leaves out joins with them.
            return None if schema is None else self.spark.createDataFrame([], schema).limit(0)

    def _write_load(self, df: DataFrame, name: str, partitions: list[str]) -> None:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
         .partitionBy(*partitions).parquet(self.path(name)))

    # Layouts -------------------------------------------------------------------------------
    def layouts(self) -> dict[str, AccountLayout]:
        if self._layouts is not None:
            return dict(self._layouts)
        df = self._read("layouts")
        if df is None:
            return {}
        self._layouts = {r["account"]: AccountLayout(r["account"], tuple(r["names"]), tuple(r["types"]),
                                            tuple(r["hash_positions"]),
                                            tuple(r["required_positions"]))
                         for r in df.collect()}
        return dict(self._layouts)

    def save_layouts(self, layouts: dict[str, AccountLayout]) -> None:
        known = self.layouts()
        new = {k: v for k, v in layouts.items() if k not in known}
        if not new:
            return
        rows = [(x.account, list(x.names), list(x.types), list(x.hash_positions),
                 list(x.required_positions)) for x in new.values()]
        self.spark.createDataFrame(rows, LAYOUT_SCHEMA).write.mode("append").parquet(
            self.path("layouts"))
        self._layouts = None

    # Loads ---------------------------------------------------------------------------------
    def load_id(self, source: str | None = None) -> int:
        """The id of the load named `source`, or a new one that no load of this store has.

        Ids are recorded before any row is written. So a replayed load gets its own id again and
        replaces its partial output, and no load ever replaces another one's rows.
        """
        loads = self._read("loads", LOAD_SCHEMA)
        source = source or f"batch-{uuid.uuid4().hex}"
        known = loads.where(F.col("source") == source).agg(F.min("load_id")).first()[0]
        if known is not None:
            return known
        new = self.last_load() + 1
        self.spark.createDataFrame([(new, source)], LOAD_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.path("loads"))
        return new

    def last_load(self) -> int:
        return self._read("loads", LOAD_SCHEMA).agg(F.max("load_id")).first()[0] or 0

    def unfinished_load(self) -> int | None:
        """The last load's id if it stopped before it was complete. A load of the same files with this
        id replaces what it left."""
        last = self.last_load()
        return last if last and not self.is_complete(last) else None

    def write_stage(self, df: DataFrame, name: str, load_id: int, *by: str) -> DataFrame:
        """Writes an intermediate table of one load, partitioned by `by`, and reads it back."""
        df = df.withColumn("load_id", F.lit(load_id).cast("bigint"))
        self._write_load(df, name, ["load_id", *by])
        return self._read(name, df.schema, f"load_id={load_id}").drop("load_id")

    def write_whole(self, df: DataFrame, name: str, load_id: int) -> DataFrame:
        """Writes an intermediate table of one load in place of what a stopped attempt left, also if it has no
        rows, and reads it back."""
        path = self.path(f"{name}/load_id={load_id}")
        df.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_raw(self, df: DataFrame) -> None:
        self._write_load(df.select(*[f.name for f in RAW_SCHEMA.fields]), "raw",
                         ["account", "load_id"])

    def replace_raw(self, rows: DataFrame, parts: DataFrame) -> None:
        """Replaces the raw rows of `parts` (account, load_id) by those of `rows`, which may have none."""
        key = ["account", "load_id"]
        folder = F.regexp_extract(decoded_path(F.col("_metadata.file_path")), "^(.*)/", 1)
        for part in (self.raw_rows().select(*key, folder.alias("folder")).distinct()
                     .join(parts, key, "left_semi").collect()):  # one row for each account of a load
            own = rows.where((F.col("account") == part["account"]) & (F.col("load_id") == part["load_id"]))
            own.drop(*key).write.mode("overwrite").option("compression", COMPRESSION).parquet(part["folder"])

    def write_prints(self, *load_ids: int) -> None:
        """Notes the fingerprints that loads brought first, for later loads to look up.

        Those of many loads in a row are also merged, once the last of them is written and whenever one changes.
        """
        for load_id in load_ids:
            rows = self.load_rows(load_id).where(~F.col("Tags").eqNullSafe(DUPLICATE))
            self._save_prints(rows, f"prints/load_id={load_id}")
        for size in MERGED_LOADS:
            for first in sorted({i - (i - 1) % size for i in load_ids}):
                if first + size - 1 in load_ids or self._is_written(f"merged_prints/loads={size}/first={first}"):
                    self._save_prints(self._union_prints(self._prints_between(first, first + size, size)),
                                      f"merged_prints/loads={size}/first={first}")

    def _save_prints(self, rows: DataFrame, name: str) -> None:
        new = rows.select("account", F.unhex("unique_hash").alias("print"), hash_prefix(F.col("unique_hash")).alias("prefix"))
        # Dealt out by two digits, so that a large load has more than sixteen tasks.
        dealt = new.repartition("prefix", F.substring("print", 1, 1))
        (dealt.select("account", F.lower(F.hex("print")).alias("unique_hash"), "prefix")
         .write.mode("overwrite").option("compression", COMPRESSION).partitionBy("prefix").parquet(self.path(name)))

    def _is_written(self, name: str) -> bool:
        files, folder = file_system(self.path(name))
        return files.get_file_info(f"{folder}/_SUCCESS").type == FileType.File

    def _prints_between(self, first: int, end: int, below: int = MERGED_LOADS[-1] + 1) -> list[DataFrame]:
        """Fingerprints of the loads from `first` to before `end`, from merged ones of fewer than `below` loads
        where there are any."""
        merged, single = [], []
        while first < end:
            for size in reversed(MERGED_LOADS):
                name = f"loads={size}/first={first}"
                if size < below and (first - 1) % size == 0 and first + size <= end and self._is_written(f"merged_prints/{name}"):
                    merged.append(name)
                    break
            else:
                size = 1
                if self._is_written(f"prints/load_id={first}"):
                    single.append(f"load_id={first}")
            first += size
        return [self.spark.read.schema(PRINT_SCHEMA).option("basePath", self.path(table))
                .parquet(*[self.path(f"{table}/{part}") for part in parts]).select("account", "unique_hash", "prefix")
                for table, parts in (("merged_prints", merged), ("prints", single)) if parts]

    def _union_prints(self, parts: list[DataFrame]) -> DataFrame:
        none = self.spark.createDataFrame([], "account string, unique_hash string, prefix string").limit(0)
        return reduce(DataFrame.unionByName, parts) if parts else none

    def known_prints(self, batch: DataFrame, load_id: int) -> DataFrame:
        """Fingerprints (account, unique_hash) from before a load, of all those that begin like one of `batch`.

        Beginnings are two digits long, so the batch has at most 256. They are broadcast, and Spark reads
        only the partitions that they name.
        """
        def beginning(unique_hash: str) -> list[Column]:
            return [hash_prefix(F.col(unique_hash)).alias("prefix"), F.substring(unique_hash, 1, 2).alias("beginning")]

        wanted = batch.select(*beginning("unique_hash")).distinct()
        return self._union_prints([
            prints.withColumn("beginning", beginning("unique_hash")[1])
            .join(F.broadcast(wanted), ["prefix", "beginning"], "left_semi").drop("beginning")
            for prints in self._prints_between(1, load_id)]).select("account", "unique_hash")

    def write_load_table(self, df: DataFrame, name: str) -> None:
        self._write_load(df, name, ["load_id"])

    def manifest(self) -> DataFrame:
        """One row for each file that a load listed; a load is complete once it has its rows here."""
        return self._read("manifest", MANIFEST_SCHEMA)

    def archived(self) -> DataFrame:
        """Loaded files that were moved out of the drop zone, or weren't `found` there."""
        return self._read("archived", ARCHIVED_SCHEMA)

    def is_complete(self, load_id: int) -> bool:
        return not self.load_manifest(load_id).isEmpty()

    def load_manifest(self, load_id: int) -> DataFrame:
        """The manifest's rows of one load."""
        return self._read("manifest", MANIFEST_SCHEMA, f"load_id={load_id}")

    def file_plans(self) -> DataFrame:
        """What each load decided on its files."""
        return self._read("plans", PLAN_SCHEMA)

    def rejects(self) -> DataFrame:
        """Records skipped for a missing required value; no rows if there were none."""
        return self._read("rejects", REJECT_SCHEMA)

    def raw_rows(self) -> DataFrame:
        """Raw rows of every account in the uniform form (values as text in stored order)."""
        return self._read("raw", RAW_SCHEMA)

    def load_rows(self, load_id: int) -> DataFrame:
        """The raw rows of one load."""
        return self._read("raw", RAW_SCHEMA, f"account=*/load_id={load_id}")

    def raw_table(self, account: str, rows: DataFrame | None = None) -> DataFrame | None:
        """One account's raw table with typed, named columns; None if the account is unknown.

        `rows` are the raw rows to take it from, by default all.
        """
        layout = self.layouts().get(account)
        if layout is None:
            return None
        rows = self.raw_rows() if rows is None else rows
        return typed_table(rows.where(F.col("account") == account), layout)

    def typed_rows(self, account: str) -> DataFrame:
        """The raw table of an account; without rows and statement columns if it has no files yet."""
        table = self.raw_table(account)
        none = AccountLayout(account, (), (), (), ())
        return typed_table(self.raw_rows().limit(0), none) if table is None else table

    # Merchant dimension --------------------------------------------------------------------
    def merchant_version(self) -> int | None:
        log = self._read("merchant/_log")
        if log is None:
            return None
        return log.agg(F.max("version")).first()[0]

    def merchants(self) -> DataFrame | None:
        version = self.merchant_version()
        if version is None:
            return None
        return self.spark.read.parquet(self.path(f"merchant/version={version}"))

    def merchants_from_load(self) -> int:
        """The last load whose merchants the dimension has; 0 if there is none."""
        log = self._read("merchant/_log", MERCHANT_LOG_SCHEMA)
        return log.agg(F.max("load_id")).first()[0] or 0

    def commit_merchants(self, df: DataFrame, load_id: int | None = None) -> int:
        """Writes a new dimension version; it becomes visible only once fully written.

        `load_id` is the last load that it was refreshed from.
        """
        version = (self.merchant_version() or 0) + 1
        df.select(*MERCHANT_COLUMNS).write.mode("overwrite").parquet(
            self.path(f"merchant/version={version}"))
        log = self.spark.createDataFrame([(version, load_id)], "version long, load_id long").withColumn(
            "committed_at", F.current_timestamp())
        log.write.mode("append").parquet(self.path("merchant/_log"))
        return version

    def write_once(self, make: Callable[[], DataFrame], name: str) -> DataFrame:
        """The table `name`, made and written unless an earlier run has written all of it."""
        path = self.path(name)
        if not self._is_written(name):
            make().write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def last_part(self, name: str, key: str) -> int | None:
        """The highest number among the parts `<key>=<number>` of a table."""
        files, folder = file_system(self.path(name))
        parts = files.get_file_info(FileSelector(folder, allow_not_found=True))
        return max((int(p.base_name.removeprefix(f"{key}=")) for p in parts if p.base_name.startswith(key)), default=None)

    def write_step(self, df: DataFrame, name: str) -> DataFrame:
        """Writes what a step works out from the current merchant version, and reads it back."""
        path = self.path(f"{name}/version={self.merchant_version() or 0}")
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
