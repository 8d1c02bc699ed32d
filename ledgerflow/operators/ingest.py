"""Typing, fingerprinting, required-value checks and duplicate tagging of statement records.

All accounts go through one projection: each record carries its account's layout arrays, and
higher-order array functions apply the per-column type, so one scan serves every account.
Values are kept as text in stored order (`values`): cleaned text for TEXT, the decimal for
NUMERIC and the epoch digits for DATETIME. `typed_table` turns them into real typed columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import (MONEY_TYPE, money_digits, money_from_digits,
                                        render_stored_money)
from ledgerflow.functions.text import clean_text, is_missing
from ledgerflow.functions.times import (datetime_parts, local_to_epoch, local_to_epoch_real_zone,
                                        parse_datetime_parts)
from ledgerflow.spec import DATETIME, NUMERIC, TEXT

DUPLICATE = "duplicate"


MONTH_RULE = "month_rule"
REAL_ZONE = "real_zone"


ALL_KINDS = frozenset({TEXT, NUMERIC, DATETIME})


def _by_kind(kind: Column, branches: dict, kinds: frozenset) -> Column:
    """CASE on the column type, with branches only for the types that can occur."""
    present = [k for k in (NUMERIC, DATETIME) if k in kinds]
    if not present:
        return branches[TEXT]()
    expr = None
    for k in present:
        expr = F.when(kind == k, branches[k]()) if expr is None else expr.when(kind == k,
                                                                                branches[k]())
    return expr.otherwise(branches[TEXT]()) if TEXT in kinds else expr


def money_text(amount: Column, digits: Column) -> Column:
    """A NUMERIC field as stored text: the decimal, with a minus kept on zero if `digits` has one."""
    return F.when(amount == 0, F.when(digits.startswith("-"), F.lit("-0.0000"))
                  .otherwise(F.lit("0.0000"))).otherwise(amount.cast("string"))


def fingerprint_text(value: Column, kind: Column, kinds: frozenset = ALL_KINDS) -> Column:
    """A stored value as the fingerprint renders it: 'nan' and 'None' stand for missing."""
    return _by_kind(kind, {
        NUMERIC: lambda: render_stored_money(value),
        DATETIME: lambda: F.coalesce(value, F.lit("None")),
        TEXT: lambda: F.coalesce(value, F.lit("nan"))}, kinds)


def with_values(records: DataFrame, shape, time_mode: str = MONTH_RULE) -> DataFrame:
    """Adds `values` (stored text per column), `unique_hash` and `missing_required`.

    unique_hash is the SHA-256 of the account name followed by the rendered values of the hash
    columns (all columns unless the spec names some), with no separator. missing_required
    lists the required columns whose raw value is missing, in spec order. `shape` (see
    `layout_widths`) says how many required and date columns an account has at most.

    Each step that costs time gets a column of its own, since Spark works out an expression inside a
    lambda again wherever it is mentioned.
    """
    raw, kinds = F.col("raw"), F.col("types")
    to_epoch = local_to_epoch_real_zone if time_mode == REAL_ZONE else local_to_epoch
    # Dates are the costly case. They are parsed by place among their account's date columns, outside
    # lambdas, so that the generated code is small enough to be compiled.
    dated = F.filter(F.transform(kinds, lambda k, i: F.when(k == DATETIME, i)), lambda i: i.isNotNull())
    slots = range(shape.dates)
    recs = records.select("*", dated.alias("_dated"), F.transform(raw, lambda r, i: F.when(
        F.get(kinds, i) == NUMERIC, money_digits(r))).alias("_digits"))
    recs = recs.select(
        "*", F.transform("_digits", money_from_digits).alias("_amounts"),
        *[datetime_parts(F.get(raw, F.get(F.col("_dated"), n))).alias(f"_parts{n}") for n in slots])
    recs = recs.select("*", *[parse_datetime_parts(F.col(f"_parts{n}")).alias(f"_date{n}") for n in slots])
    recs = recs.select("*", F.array(*[to_epoch(F.col(f"_date{n}")).cast("string") for n in slots])
                       .cast("array<string>").alias("_epochs"))

    def stored(field: Column, i: Column) -> Column:
        kind = F.get(kinds, i)
        return (F.when(kind == TEXT, clean_text(field))
                .when(kind == NUMERIC, money_text(F.get(F.col("_amounts"), i), F.get(F.col("_digits"), i)))
                .otherwise(F.get(F.col("_epochs"), (F.array_position("_dated", i) - 1).cast("int"))))

    recs = recs.withColumn("values", F.transform(raw, stored)).drop(
        "_dated", "_digits", "_amounts", "_epochs", *[f"_{name}{n}" for n in slots for name in ("parts", "date")])
    rendered = F.transform(F.col("hash_positions"),
                           lambda p: fingerprint_text(F.get(F.col("values"), p), F.get(kinds, p)))
    recs = recs.withColumn("_rendered", rendered)
    digest = F.sha2(F.concat(F.col("account"), F.array_join(F.col("_rendered"), "")), 256)
    missing = []
    for j in range(shape.required):
        p = F.get(F.col("required_positions"), j)
        missing.append(F.when(p.isNotNull() & is_missing(F.get(raw, p)), F.get(F.col("stored"), p)))
    missing_col = (F.array_compact(F.array(*missing)) if missing
                   else F.array().cast("array<string>"))
    return (recs.withColumn("unique_hash", digest).withColumn("missing_required", missing_col)
            .drop("_rendered"))


def kept_records(records: DataFrame) -> DataFrame:
    """Records of accepted files that are not blank and have every required value."""
    return records.where(F.col("accepted") & ~F.col("blank") & (F.size("missing_required") == 0))


def rejected_records(records: DataFrame) -> DataFrame:
    """Records of accepted files skipped for a missing required value."""
    return records.where(F.col("accepted") & ~F.col("blank") & (F.size("missing_required") > 0))


def order_key(*cols: str) -> Column:
    """A struct of the columns, each once, in order; compares lexicographically."""
    return F.struct(*[F.col(c) for c in dict.fromkeys(cols)])


def with_tags(rows: DataFrame, firsts: DataFrame, key: list[str]) -> DataFrame:
    """Adds Tags: '' for the rows whose key is in `firsts`, else 'duplicate'.

    `key` is a file and a record number in it. The firsts reach the rows as bitmaps over the numbers of a
    file, one bit a record. These are small enough to be broadcast, so the rows themselves aren't shuffled.
    """
    file, number = key
    bucket = F.bitmap_bucket_number(number).alias("_bucket")
    place = F.bitmap_bit_position(number)
    # Dealt out before they are grouped, since a started bitmap is larger than the few rows in it.
    marks = (firsts.select(file, bucket, place.alias("_place")).repartition(file, "_bucket")
             .groupBy(file, "_bucket").agg(F.bitmap_construct_agg("_place").alias("_bits"),
                                           F.max("_place").alias("_last"))
             .select(file, "_bucket", F.substring("_bits", F.lit(1), (F.col("_last") / 8).cast("int") + 1).alias("_bits")))
    byte = F.hex(F.substring("_bits", (place / 8).cast("int") + 1, F.lit(1)))
    first = F.getbit(F.conv(byte, 16, 10).cast("int"), (place % 8).cast("int")) == 1
    return (rows.select("*", bucket).join(F.broadcast(marks), [file, "_bucket"], "left")
            .withColumn("Tags", F.when(first, F.lit("")).otherwise(F.lit(DUPLICATE))).drop("_bucket", "_bits"))


def _first_rows(rows: DataFrame, order: list[str], key: list[str]) -> DataFrame:
    """The `first` row by `order` of each fingerprint (account, print), found with a grouped minimum.

    It is combined map-side, so a fingerprint shared by a third of all rows costs one partial row per task.
    """
    return (rows.groupBy("account", F.unhex("unique_hash").alias("print"))
            .agg(F.min(order_key(*order, *key)).alias("first")))


def tag_duplicates(rows: DataFrame, order: list[str], key: list[str]) -> DataFrame:
    """Adds Tags: '' for the first row of each (account, unique_hash) by `order`, else 'duplicate'.

    Rows are never dropped, and the outcome does not depend on partitioning. `key` names a row's file and
    its number in it.
    """
    return with_tags(rows, _first_rows(rows, order, key).select("first.*"), key)


def tag_against_history(batch: DataFrame, history: DataFrame, order: list[str],
                        key: list[str]) -> DataFrame:
    """Tags a batch: 'duplicate' when the fingerprint is stored for the account already or
    occurs earlier in the batch.

    `history` needs only account and unique_hash. It is first reduced to the fingerprints that the
    batch has; for a small batch these are broadcast, so that the history is read but not shuffled.
    """
    prints = ["account", "print"]
    own, stored = (rows.select("account", F.unhex("unique_hash").alias("print")) for rows in (batch, history))
    firsts = _first_rows(batch, order, key).join(stored.join(own, prints, "left_semi"), prints, "left_anti")
    return with_tags(batch, firsts.select("first.*"), key)


def active(rows: DataFrame) -> DataFrame:
    """Rows the ledger uses: Tags NULL or anything but exactly 'duplicate'."""
    return rows.where(~F.col("Tags").eqNullSafe(DUPLICATE))


def without_ignored(rows: DataFrame, hashes: list[str], enabled: bool = False) -> DataFrame:
    """Rows whose fingerprint is not listed, when enabled; unchanged otherwise."""
    if not enabled or not hashes:
        return rows
    return rows.where(~F.col("unique_hash").isin(*hashes))


def without_configured(rows: DataFrame, specs) -> DataFrame:
    """Rows whose fingerprint their account's spec doesn't list as one to ignore."""
    for account in specs.names():
        listed = specs.get(account).ignore_hashes
        if listed:
            rows = rows.where((F.col("account") != account) | ~F.col("unique_hash").isin(*listed))
    return rows


def short_hash(unique_hash: Column) -> Column:
    """The label the ledger shows: first 5 characters, '...', last 4 characters."""
    return F.concat(F.substring(unique_hash, 1, 5), F.lit("..."), F.substring(unique_hash, -4, 4))


def typed_column(values: Column, position: int, kind: str) -> Column:
    value = F.get(values, position)
    if kind == NUMERIC:
        return value.cast(MONEY_TYPE)
    if kind == DATETIME:
        return value.cast("bigint")
    return value


#: The columns that a raw table has beside those of the statements.
STORE_COLUMNS = ("load_id", "source_file", "record_no", "arrived_at", "unique_hash", "Tags", "created")


def table_names(names: tuple[str, ...]) -> list[str]:
    """The names of a raw table's statement columns. Column names ignore case, so a name that the
    store or an earlier column has already gets its position appended."""
    taken, unique = {c.lower() for c in STORE_COLUMNS}, []
    for position, name in enumerate(names, start=1):
        unique.append(f"{name} ({position})" if name.lower() in taken else name)
        taken.add(unique[-1].lower())
    return unique


def typed_table(rows: DataFrame, layout) -> DataFrame:
    """An account's raw rows with its stored columns as real typed columns, by name."""
    cols = [typed_column(F.col("values"), i, k).alias(n)
            for i, (n, k) in enumerate(zip(table_names(layout.names), layout.types))]
    return rows.select(*[c for c in STORE_COLUMNS if c in rows.columns], *cols)
