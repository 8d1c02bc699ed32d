"""Statement dates and times: lenient parsing, storage as epoch seconds, display as local dates.

Statement times are local US Eastern wall-clock times. The stored form is UTC epoch seconds.
The default conversion approximates daylight saving by month (April to October is UTC-4, the
rest UTC-5); the real-zone variant uses the America/New_York rules instead. The two modes are
never mixed. All conversions here are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.text import WHITE_SPACE

EASTERN = "America/New_York"

# Accepted layouts, tried after trimming. Month first. Each is rewritten to one canonical
# text, MARK + 'year|month|day|hour|minute|second|fraction|zone', then split once; the three
# layouts cannot match the same text.
MARK = "\u0001"
_US_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?\z"
_ISO_DATE = (r"^(\d{4})-(\d{2})-(\d{2})"
             r"(?:[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?\z")
_BARE_TIME = r"^(\d{2}):(\d{2}):(\d{2})\z"
_CANONICAL = (
    (_US_DATE, MARK + "$3|$1|$2|$4|$5|$6||"),
    (_ISO_DATE, MARK + "$1|$2|$3|$4|$5|$6|$7|$8"),
    (_BARE_TIME, MARK + "1970|1|1|$1|$2|$3||"),
)


def _canonical(text: Column) -> Column:
    """The canonical text, running only the layout that the text's shape points to."""
    (us, us_to), (iso, iso_to), (bare, bare_to) = _CANONICAL
    out = (F.when(F.instr(text, "/") > 0, F.regexp_replace(text, us, us_to))
           .when(F.substring(text, 5, 1) == "-", F.regexp_replace(text, iso, iso_to))
           .when(F.substring(text, 3, 1) == ":", F.regexp_replace(text, bare, bare_to)))
    return F.get(F.split(out, "^" + MARK), 1)


def _int(parts: Column, i: int, default: int | None = None) -> Column:
    value = F.get(parts, i)
    number = F.when(value != "", value).try_cast("int")
    return number if default is None else F.coalesce(number, F.lit(default))


def datetime_parts(raw: Column) -> Column:
    """The accepted layouts' fields as array<string>: year, month, day, hour, minute, second,
    fraction, zone; NULL when the text fits no layout."""
    return F.split(_canonical(F.btrim(raw, F.lit(WHITE_SPACE))), r"\|")


def parse_datetime(raw: Column) -> Column:
    """Parse raw date text to struct<parsed: timestamp_ntz, offset_minutes: int>.

    Accepts M/D/YYYY and M/D/YY (00-68 is 20YY) with an optional H:mm[:ss]; ISO dates with an
    optional time, fraction and written offset ('Z' or +HH:MM); and a bare HH:mm:ss, dated
    1970-01-01. Impossible dates and any other text give NULLs.
    """
    return parse_datetime_parts(datetime_parts(raw))


def parse_datetime_parts(parts: Column) -> Column:
    """parse_datetime from the fields `datetime_parts` extracted."""
    year_text = F.get(parts, 0)
    year = _int(parts, 0)
    year = F.when(F.length(year_text) == 2,
                  F.when(year <= 68, year + 2000).otherwise(year + 1900)).otherwise(year)
    fraction = F.substring(F.concat(F.lit("0"), F.coalesce(F.get(parts, 6), F.lit(""))), 1, 8)
    seconds = (_int(parts, 5, 0).cast("decimal(8,6)")
               + F.when(fraction != "0", fraction.try_cast("decimal(8,6)")).otherwise(0))
    parsed = F.try_make_timestamp_ntz(year, _int(parts, 1), _int(parts, 2), _int(parts, 3, 0),
                                      _int(parts, 4, 0), seconds.cast("decimal(8,6)"))
    zone = F.get(parts, 7)
    zone_minutes = F.when(zone == "Z", F.lit(0)).when(
        zone != "",
        F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
        * (F.substring(zone, 2, 2).try_cast("int") * 60 + F.substring(zone, 5, 2).try_cast("int")))
    offset = F.when(parsed.isNotNull(), zone_minutes.cast("int"))
    return F.struct(parsed.alias("parsed"), offset.alias("offset_minutes"))


def wall_clock_seconds(ts_ntz: Column) -> Column:
    """Seconds of a wall-clock timestamp read as UTC, fractions dropped."""
    return (F.unix_date(F.to_date(ts_ntz)).cast("bigint") * 86400
            + F.hour(ts_ntz) * 3600 + F.minute(ts_ntz) * 60 + F.second(ts_ntz))


def month_rule_offset_hours(month: Column) -> Column:
    """Hours between US Eastern and UTC, approximated by month: 4 in April to October, else 5."""
    return F.when(month.between(4, 10), F.lit(4)).otherwise(F.lit(5))


def local_to_epoch(parts: Column) -> Column:
    """Epoch seconds of a parsed statement time under the month rule.

    The month is taken as written. A written offset is applied and the time is then shifted
    again by the month rule, as the statements' loader does.
    """
    parsed, offset = parts["parsed"], parts["offset_minutes"]
    base = wall_clock_seconds(parsed) - F.coalesce(offset, F.lit(0)).cast("bigint") * 60
    return (base + month_rule_offset_hours(F.month(parsed)) * 3600).cast("bigint")


def local_to_epoch_real_zone(parts: Column) -> Column:
    """Epoch seconds of a parsed statement time read in America/New_York.

    A written offset is used alone. Otherwise a nonexistent local time takes the offset before
    the transition and an ambiguous one the earlier instant.
    """
    parsed, offset = parts["parsed"], parts["offset_minutes"]
    with_offset = wall_clock_seconds(parsed) - offset.cast("bigint") * 60
    zoned = F.unix_seconds(F.make_timestamp(
        F.year(parsed), F.month(parsed), F.dayofmonth(parsed), F.hour(parsed),
        F.minute(parsed), F.second(parsed).cast("decimal(8,6)"), F.lit(EASTERN)))
    return F.when(parsed.isNull(), F.lit(None).cast("bigint")).when(
        offset.isNotNull(), with_offset).otherwise(zoned)


def epoch_utc_date(epoch: Column) -> Column:
    """UTC calendar date of an epoch."""
    return F.date_from_unix_date(F.floor(epoch / 86400).cast("int"))


def epoch_to_local_date(epoch: Column) -> Column:
    """Local date of an epoch under the month rule, with the month taken in UTC."""
    hours = month_rule_offset_hours(F.month(epoch_utc_date(epoch)))
    return epoch_utc_date(epoch - hours * 3600)


def epoch_to_zone_date(epoch: Column, zone: str = EASTERN) -> Column:
    """Calendar date of an epoch in a real time zone."""
    utc_wall = F.timestamp_add("SECOND", epoch, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall))
