"""CSV record tokenizing with Spark's own CSV parser, one record at a time.

A record is the text of one CSV record; quoted fields may hold commas, doubled quotes and line
breaks. Records are tokenized by `from_csv` into a fixed number of string fields, so the work
stays in the JVM and needs no per-file task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 4180 quoting: fields are quoted with '"' and a quote inside is written twice.
CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}

# A comma that is followed by an even number of quotes lies outside any quoted field.
_FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*\z)'


def field_count(record: Column) -> Column:
    """Number of fields in a single-line record, counting separators outside quotes."""
    return F.size(F.split(record, _FIELD_SEPARATOR))


def parse_record(record: Column, width: int) -> Column:
    """A record tokenized to struct<f0..f{width-1}: string>.

    Unquoted text is kept exactly, surrounding spaces included. Empty fields and fields past
    the end of the record are NULL; fields past `width` are dropped.
    """
    schema = ", ".join(f"f{i} string" for i in range(width))
    return F.from_csv(record, schema, CSV_OPTIONS)


def struct_fields(parsed: Column, width: int) -> Column:
    """The fields of a `parse_record` struct column as array<string>."""
    return F.array(*[parsed[f"f{i}"] for i in range(width)])


def tokenize(df, record: str, width: int, out: str):
    """Adds column `out`: the fields of `record` as array<string> of `width` entries.

    The record is parsed once into its own column, and the array is read from that column.
    """
    tmp = f"_{out}_parsed"
    return (df.withColumn(tmp, parse_record(F.col(record), width))
            .withColumn(out, struct_fields(F.col(tmp), width)).drop(tmp))


def ends_quoted(line: Column, starts_quoted: bool) -> Column:
    """1 if a quoted field is still open at the end of `line`, else 0.

    A quote opens a field only at the field's start; elsewhere in an unquoted field it is plain text.
    """
    outside, quoted, text = F.lit(0), F.lit(1), F.lit(2)  # text: after a quote that is plain text
    parts = F.split(line, '"')

    def after_quote(state: Column, before: Column) -> Column:
        opens = before.endswith(",") | ((state == outside) & (before == ""))
        return F.when(state == quoted, outside).when(opens, quoted).otherwise(text)

    return F.aggregate(F.slice(parts, 1, F.size(parts) - 1), quoted if starts_quoted else outside,
                       after_quote, lambda state: (state == quoted).cast("int"))


def records_of(text: Column) -> Column:
    """The records of a short text, such as a file's header block: its lines, joined where a quoted
    field goes on."""
    def add(done: Column, line: Column) -> Column:
        records, goes_on = done["records"], done["quoted"] == 1
        last = F.concat(F.element_at(records, -1), F.lit("\n"), line)
        return F.struct(
            F.when(goes_on, F.concat(F.slice(records, F.lit(1), F.size(records) - 1), F.array(last)))
            .otherwise(F.concat(records, F.array(line))).alias("records"),
            F.when(goes_on, ends_quoted(line, True)).otherwise(ends_quoted(line, False)).alias("quoted"))

    none = F.struct(F.array().cast("array<string>").alias("records"), F.lit(0).alias("quoted"))
    return F.aggregate(F.split(text, "\n"), none, add, lambda done: F.transform(
        done["records"], lambda record: F.regexp_replace(record, r"\r\z", "")))


def record_at(text: Column, index: Column) -> Column:
    """The index-th (1-based) record of a short text."""
    return F.get(records_of(text), index - 1)


def is_blank(record: Column) -> Column:
    """True for a blank record, which holds no fields at all."""
    return record.isNull() | record.rlike(r"^\s*$")
