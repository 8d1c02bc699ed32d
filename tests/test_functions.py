"""Golden cases for the scalar cleaning, money, date and fingerprint expressions."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions import money, text, times
from ledgerflow.operators.ingest import short_hash, with_values
from ledgerflow.operators.records import AccountLayout, layout_widths
from ledgerflow.spec import DATETIME, NUMERIC, TEXT


def _eval(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_null_tokens(spark):
    raws = ["", "NA", "N/A", "nan", "None", "#N/A", "<NA>", "null", " NA", "Null", "x"]
    assert _eval(spark, raws, text.is_missing) == [True] * 8 + [False] * 3


def test_normalize_whitespace(spark):
    raws = ["  WEB  SHOP ", "A B", "tab\there", "line\nbreak", "\u001cX\u001f", "   ",
            "Café  été"]
    assert _eval(spark, raws, text.normalize_whitespace) == [
        "WEB SHOP", "A B", "tab here", "line break", "X", "", "Café été"]


@pytest.mark.parametrize("raw,amount", [
    ("$1,234.56", "1234.56"), ("- $25.00", "-25"), ("+ $7.5", "7.5"), ("(12.00)", "12"),
    ("1e5", "15"), (".5", "0.5"), ("5.", "5"), ("12.00-", None), ("1.2.3", None), ("-", None),
    ("", None), ("USD 4.00", "4"), ("0.00005", "0.0001"), ("-0.00005", "-0.0001"),
    ("0.00004999", "0"),
])
def test_parse_money(spark, raw, amount):
    got = _eval(spark, [raw], money.parse_money)[0]
    assert got == (None if amount is None else Decimal(amount))


def test_render_money(spark):
    df = spark.createDataFrame([("25.50",), ("4.00",), ("-0.00",), ("1234.56",), (None,)], "v string")
    out = df.select(money.render_money(money.parse_money(F.col("v")),
                                       F.coalesce(money.money_digits(F.col("v")), F.lit(""))))
    assert [r[0] for r in out.collect()] == ["25.5", "4.0", "-0.0", "1234.56", "None"]


@pytest.mark.parametrize("raw,epoch,local", [
    ("01/15/2024", 1705294800, date(2024, 1, 15)),
    ("07/04/2024", 1720065600, date(2024, 7, 4)),
    ("03/20/2024", 1710910800, date(2024, 3, 20)),
    ("2024-03-31 23:30:00", 1711945800, date(2024, 4, 1)),
    ("2024-10-31 20:30:00", 1730421000, date(2024, 10, 31)),
    ("2024-07-04T02:30:00Z", 1720074600, date(2024, 7, 4)),
    ("2/30/2024", None, None),
    ("Not Available", None, None),
])
def test_dates_month_rule(spark, raw, epoch, local):
    df = spark.createDataFrame([(raw,)], "v string")
    e = times.local_to_epoch(times.parse_datetime(F.col("v")))
    row = df.select(e.alias("e"), times.epoch_to_local_date(e).alias("d")).first()
    assert (row.e, row.d) == (epoch, local)


def test_parse_datetime_layouts(spark):
    raws = ["1/5/24 7:05", "12/31/1999 23:59:59", "2024-01-02T03:04:05.5+02:00", "08:15:00",
            "13/45/2023", "pending", "1/5/69"]
    df = spark.createDataFrame([(r,) for r in raws], "v string")
    parts = times.parse_datetime(F.col("v"))
    rows = df.select(parts["parsed"], parts["offset_minutes"]).collect()
    assert rows[0][0] == datetime(2024, 1, 5, 7, 5) and rows[0][1] is None
    assert rows[1][0] == datetime(1999, 12, 31, 23, 59, 59)
    assert rows[2][0] == datetime(2024, 1, 2, 3, 4, 5, 500000) and rows[2][1] == 120
    assert rows[3][0] == datetime(1970, 1, 1, 8, 15)
    assert rows[4][0] is None and rows[5][0] is None
    assert rows[6][0] == datetime(1969, 1, 5)


def test_real_zone(spark):
    df = spark.createDataFrame([("03/20/2024",), ("2024-03-31 23:30:00",), ("2024-07-04T02:30:00Z",)],
                               "v string")
    e = times.local_to_epoch_real_zone(times.parse_datetime(F.col("v")))
    rows = df.select(e, times.epoch_to_zone_date(e)).collect()
    assert rows[0][0] == 1710907200 and rows[0][1] == date(2024, 3, 20)
    assert rows[1][1] == date(2024, 3, 31)
    assert rows[2][0] == 1720060200


def test_short_hash(spark):
    h = "592fe84a4bc68893328ce2eefbab5509d94b5494308584ddf4092fe424b49f62"
    assert _eval(spark, [h], short_hash) == ["592fe...9f62"]


def test_costly_steps_of_typing_run_once_for_each_field(spark, capsys):
    layout = AccountLayout("a", ("Note", "Date", "Amount"), (TEXT, DATETIME, NUMERIC), (0, 1, 2), ())
    rows = spark.createDataFrame(
        [("a", [" x  y", "01/05/2024", "$-0.00"], list(layout.types), [0, 1, 2], [], list(layout.names)),
         ("a", ["NA", "soon", "1.23456"], list(layout.types), [0, 1, 2], [], list(layout.names))],
        "account string, raw array<string>, types array<string>, hash_positions array<int>, "
        "required_positions array<int>, stored array<string>")
    typed = with_values(rows, layout_widths({"a": layout}))
    assert [r["values"] for r in typed.collect()] == [["x y", "1704430800", "-0.0000"], [None, None, "1.2346"]]
    typed.explain()
    assert capsys.readouterr().out.count(r"[^0-9.\-]") == 1
