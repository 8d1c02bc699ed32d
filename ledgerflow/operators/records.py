"""From statement files and their records to aligned, per-account field arrays.

Each file has a header block (`header_text`: preamble records, then the header record) and data
records numbered from 1. An account's stored columns are the named header fields of its earliest
file, by (arrived_at, path). Later files are aligned to them by name, so a file with reordered
columns still loads correctly; a file whose set of names differs is quarantined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.csv import field_count, is_blank, record_at, tokenize
from ledgerflow.spec import DATETIME, AccountSpecs


@dataclass(frozen=True)
class AccountLayout:
    """The stored columns of one account's raw table and how each is typed and used."""

    account: str
    names: tuple[str, ...]
    types: tuple[str, ...]
    hash_positions: tuple[int, ...]
    required_positions: tuple[int, ...]

    @classmethod
    def build(cls, account: str, names: list[str], specs: AccountSpecs) -> AccountLayout:
        spec = specs.get(account)
        index = {}
        for i, name in enumerate(names):
            index.setdefault(name, i)
        if spec.hash_columns:
            hashed = tuple(index[c] for c in spec.hash_columns if c in index)
        else:
            hashed = tuple(range(len(names)))
        required = tuple(index[c] for c in spec.required_columns if c in index)
        return cls(account, tuple(names), tuple(spec.type_of(n) for n in names), hashed, required)


LAYOUT_SCHEMA = T.StructType([
    T.StructField("account", T.StringType(), False),
    T.StructField("names", T.ArrayType(T.StringType()), False),
    T.StructField("types", T.ArrayType(T.StringType()), False),
    T.StructField("hash_positions", T.ArrayType(T.IntegerType()), False),
    T.StructField("required_positions", T.ArrayType(T.IntegerType()), False),
])


def layouts_frame(spark: SparkSession, layouts: dict[str, AccountLayout]) -> DataFrame:
    rows = [(x.account, list(x.names), list(x.types), list(x.hash_positions),
             list(x.required_positions)) for x in layouts.values()]
    return spark.createDataFrame(rows, LAYOUT_SCHEMA)


def _account_lookup(values: dict[str, Column], account: Column, default: Column) -> Column:
    expr = default
    for name, value in values.items():
        expr = F.when(account == F.lit(name), value).otherwise(expr)
    return expr


def header_row_of(account: Column, specs: AccountSpecs) -> Column:
    """1-based header record per account; 0 for accounts configured without a header."""
    rows = {}
    for name in specs.names():
        spec = specs.get(name)
        if spec.has_header and spec.header_row != 1:
            rows[name] = F.lit(spec.header_row)
        elif not spec.has_header:
            rows[name] = F.lit(0)
    return _account_lookup(rows, account, F.lit(1))


def configured_headers(account: Column, specs: AccountSpecs) -> Column:
    names = {n: F.array(*[F.lit(h) for h in specs.get(n).headers])
             for n in specs.names() if not specs.get(n).has_header}
    return _account_lookup(names, account, F.lit(None).cast("array<string>"))


def file_headers(files: DataFrame, specs: AccountSpecs) -> DataFrame:
    """Per file: path, account, arrived_at, header_record, n_fields, header_row.

    `header_record` is NULL for accounts whose names come from configuration.
    """
    row = header_row_of(F.col("account"), specs)
    record = F.when(row > 0, record_at(F.col("header_text"), row))
    fixed = configured_headers(F.col("account"), specs)
    n = F.coalesce(F.when(row > 0, field_count(record)).otherwise(F.size(fixed)), F.lit(0))
    return files.select("path", "account", "arrived_at",
                        record.alias("header_record"), n.alias("n_fields"),
                        row.alias("header_row"))


def tokenize_width(headers: DataFrame) -> int:
    """Widest header of the listed files: the number of fields any record needs."""
    width = headers.agg(F.max("n_fields")).first()[0]
    return max(int(width or 1), 1)


def numbered_repeats(names: Column) -> Column:
    """Header fields with '.1', '.2', ... after the repeats of a name, so that each is told apart."""
    def earlier(name, i):
        return F.size(F.filter(F.slice(names, 1, i), lambda other: other == name))

    return F.transform(names, lambda name, i: F.when(
        (name != "") & (earlier(name, i) > 0),
        F.concat(name, F.lit("."), earlier(name, i).cast("string"))).otherwise(name))


def header_names(headers: DataFrame, specs: AccountSpecs, width: int) -> DataFrame:
    """Adds `headings`, the header fields in file order, NULL for an empty (unnamed) one, and `names`,
    the same with repeats told apart."""
    fixed = configured_headers(F.col("account"), specs)
    headers = tokenize(headers, "header_record", width, "_header_fields")
    headers = headers.withColumn("_header_fields", F.slice("_header_fields", 1, F.col("n_fields")))
    missing = F.col("header_record").isNull() & (F.col("header_row") > 0)
    headings = (F.when(missing, F.array().cast("array<string>"))
                .when(F.col("header_row") > 0, F.col("_header_fields")).otherwise(fixed))
    return headers.withColumn("headings", headings).withColumn(
        "names", numbered_repeats(F.col("headings"))).drop("_header_fields")


def named(names: Column) -> Column:
    """The header fields that carry a name, in file order."""
    return F.filter(names, lambda x: x.isNotNull() & (x != ""))


def expected_layouts(names: DataFrame, specs: AccountSpecs,
                     frozen: dict[str, AccountLayout] | None = None) -> dict[str, AccountLayout]:
    """Stored columns per account: those of its earliest file, unless already frozen.

    A file without any named header field cannot fix an account's columns. Only one row per
    account reaches the driver.
    """
    first = (names.where(F.size(named(F.col("names"))) > 0).groupBy("account")
             .agg(F.min_by(named(F.col("names")), F.struct("arrived_at", "path")).alias("names"))
             .collect())
    layouts = dict(frozen or {})
    for row in first:
        if row["account"] not in layouts:
            layouts[row["account"]] = AccountLayout.build(row["account"], list(row["names"]), specs)
    return layouts


def file_plan(names: DataFrame, layouts: DataFrame) -> DataFrame:
    """Per file: signature, whether it is accepted, and where each stored column sits in it.

    A file is accepted when its set of names equals its account's stored set; order may differ.
    `positions` holds, per stored column, the 1-based field position in this file (0 if absent).
    """
    joined = names.join(layouts.select("account", F.col("names").alias("stored"), "types",
                                       "hash_positions", "required_positions"), "account", "left")
    own = named(F.col("names"))
    same_set = F.array_sort(F.array_distinct(own)) == F.array_sort(F.array_distinct(F.col("stored")))
    positions = F.transform(F.col("stored"), lambda s: F.array_position(F.col("names"), s).cast("int"))
    return joined.select(
        "path", "account", "arrived_at", "headings", "names", "n_fields",
        F.array_join(named(F.col("headings")), ",").alias("signature"),
        F.coalesce(same_set, F.lit(False)).alias("accepted"),
        positions.alias("positions"), "stored", "types", "hash_positions", "required_positions")


def data_records(lines: DataFrame, plan: DataFrame, width: int, stored_width: int) -> DataFrame:
    """Data records of the planned files with their fields aligned to the stored columns.

    Columns: account, source_file, record_no, arrived_at, accepted, blank, fields (this file's
    order, n_fields long) and raw (stored order, NULL where the file lacks the column), plus the
    layout arrays. `stored_width` is the widest stored layout; alignment is written out per
    position so it compiles with the rest of the projection.

    Files with the same header share one row of layout arrays. So what is joined to the records is small
    and can be broadcast however many files there are.
    """
    plan = plan.withColumn("_header", F.xxhash64("account", "headings"))
    files = plan.select(F.col("path").alias("source_file"), "account", "arrived_at", "_header")
    layouts = plan.drop("path", "account", "arrived_at").dropDuplicates(["_header"])
    rec = lines.join(F.broadcast(files), "source_file").join(F.broadcast(layouts), "_header")
    rec = tokenize(rec, "line", width, "_all_fields")
    rec = rec.withColumn("fields", F.slice(F.col("_all_fields"), 1, F.col("n_fields")))
    aligned = []
    for i in range(max(stored_width, 1)):
        p = F.get(F.col("positions"), i)
        aligned.append(F.when(p > 0, F.get(F.col("fields"), p - 1)))
    raw = F.slice(F.array(*aligned), 1, F.size("positions"))
    return rec.select(
        "account", "source_file", "record_no", "arrived_at", "accepted",
        is_blank(F.col("line")).alias("blank"), "headings", "fields", raw.alias("raw"),
        "stored", "types", "hash_positions", "required_positions")


@dataclass(frozen=True)
class LayoutShape:
    """What the record projection must handle: the widest stored layout, and the most required and
    date columns that an account has."""

    stored: int
    required: int
    dates: int


def layout_widths(layouts: dict[str, AccountLayout]) -> LayoutShape:
    values = list(layouts.values())
    return LayoutShape(max([len(x.names) for x in values] or [1]),
                       max([len(x.required_positions) for x in values] or [0]),
                       max([x.types.count(DATETIME) for x in values] or [0]))
