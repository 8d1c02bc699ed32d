"""Money parsing: statement amounts are loose text such as '$1,234.56' or '- $25.00'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,4)"

# After stripping, a number is an optional minus sign and digits with at most one point.
_NUMBER = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def money_digits(raw: Column) -> Column:
    """Keep only ASCII digits, '.' and '-'; parentheses, currency signs and letters go."""
    return F.regexp_replace(raw, r"[^0-9.\-]", "")


def parse_money(raw: Column) -> Column:
    """Parse raw money text to decimal(18,4), rounding half away from zero; NULL if invalid.

    '(12.00)' is +12 and '1e5' is 15, as the statements' loader reads them. Only the fifth
    fraction digit can change rounding at four places, so longer fractions are cut first,
    which keeps the rounding exact.
    """
    return money_from_digits(money_digits(raw))


def money_from_digits(digits: Column) -> Column:
    """parse_money from text already reduced to digits, '.' and '-'."""
    point = F.instr(digits, ".")
    short = F.when(point > 0, F.substring(digits, 1, point + 5)).otherwise(digits)
    rounded = F.round(short.try_cast("decimal(38,5)"), 4)
    return F.when(digits.rlike(_NUMBER), rounded.try_cast(MONEY_TYPE))


def render_stored_money(text: Column) -> Column:
    """Fingerprint text of a stored amount ('25.5000', '-0.0000'): trailing zeros cut down to
    one decimal, as Python prints a float ('25.5', '-0.0'); 'None' if missing."""
    cut = (F.when(text.endswith("000"), F.lit(3)).when(text.endswith("00"), F.lit(2))
           .when(text.endswith("0"), F.lit(1)).otherwise(F.lit(0)))
    short = F.substring(text, F.lit(1), F.length(text) - cut)
    return F.coalesce(F.when(F.length(text) > 16, _shortest(text)).otherwise(short), F.lit("None"))


def _shortest(text: Column) -> Column:
    """An amount of more digits than a double holds, with the fewest that give the same double."""
    number = text.cast("double")
    exact = number.cast("decimal(24,6)")
    options = [F.round(exact, n).cast("decimal(24,4)") for n in (1, 2, 3, 4)]
    fitting = F.coalesce(*[F.when(o.cast("double") == number, o) for o in options])
    return F.regexp_replace(fitting.cast("string"), r"(\.[0-9]+?)0+$", "$1")


def render_money(amount: Column, digits: Column) -> Column:
    """Text of an amount as Python prints a float: '25.5', '4.0', '-0.0'; 'None' if missing.

    Exact for amounts of up to 15 significant digits, which covers every decimal(18,4) below
    one hundred billion.
    """
    text = F.regexp_replace(amount.cast("string"), r"(\.[0-9]+?)0+$", "$1")
    negative_zero = (amount == 0) & digits.startswith("-")
    return (F.when(amount.isNull(), F.lit("None"))
            .when(negative_zero, F.lit("-0.0"))
            .otherwise(text))
