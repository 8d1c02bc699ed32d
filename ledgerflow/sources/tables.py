"""Readers for the drop zone's tabular form and the merchant inputs.

A drop zone can arrive as two Parquet tables instead of a folder of CSV files:
`statement_file` (path, account, arrived_at, header_text: the records before the data) and
`statement_line` (source_file, record_no, line: one CSV record each). Both forms feed the same
record pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.times import wall_clock_seconds


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def utc_timestamp(df: DataFrame, column: str) -> DataFrame:
    """A UTC wall-clock column without zone (timestamp_ntz) as an instant (timestamp)."""
    if dict(df.dtypes).get(column) != "timestamp_ntz":
        return df
    micros = F.unix_micros(F.timestamp_seconds(wall_clock_seconds(F.col(column))))
    fraction = F.date_part(F.lit("SECOND"), F.col(column)) * 1_000_000 % 1_000_000
    return df.withColumn(column, F.timestamp_micros(micros + fraction.cast("bigint")))


def statement_files(spark: SparkSession, folder: str) -> DataFrame:
    files = _table(spark, folder, "statement_file").select("path", "account", "arrived_at",
                                                            "header_text")
    return utc_timestamp(files, "arrived_at")


def statement_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All records; dealt out over the cores if the table is stored in fewer pieces than there are."""
    lines = _table(spark, folder, "statement_line").select("source_file", "record_no", "line")
    if lines.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism:
        return lines.repartition("source_file", "record_no")
    return lines


def merchant_seed(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "merchant_seed")


def enrichment_replies(spark: SparkSession, folder: str) -> DataFrame:
    return utc_timestamp(_table(spark, folder, "enrichment_reply"), "received_at")


def provider_entries(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "provider_entry")
