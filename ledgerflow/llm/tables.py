"""Tables written to the shared work folder, so that later steps reread them after lost executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ledgerflow.plans.store import work_root


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` written as Parquet to a new folder under the shared work root, and read back."""
    spark = df.sparkSession
    path = f"{work_root(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
