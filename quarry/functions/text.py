"""Scalar text functions: lenient number casts, multi-format timestamps, UTF-8 checks, display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts the crash date text is written in, tried in this order (Spark datetime patterns).
CRASH_DATE_FORMATS = (
    "MM/dd/yyyy hh:mm:ss a",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss.SSS",
)
# The same layouts as whole-text patterns with their fields captured.
_US_12_HOUR = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) ([AaPp][Mm])\z"
_ISO_SPACE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
_ISO_T_MILLIS = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})[.]([0-9]{3})\z"


# Optional sign, digits, optional fraction (or a bare fraction such as '.5').
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
#: ASCII control characters and the space.
ASCII_BLANKS = "".join(map(chr, [*range(33), 127]))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_to_int(c) -> Column:
    """Read text as a plain decimal number and truncate it toward zero.

    ``'12'``, ``'12.0'`` and ``'12.7'`` give 12; surrounding spaces and ASCII
    control characters are ignored; ``'None'``, empty text, exponent forms such as ``'1e2'``, other
    non-numbers, null and values outside the int range give null.  The digits
    before the point are the truncated number, however many follow it.
    """
    text = F.btrim(_col(c).cast("string"), F.lit(ASCII_BLANKS))
    whole = F.concat(F.regexp_extract(text, "^[+-]?", 0), F.lit("0"), F.regexp_extract(text, "^[+-]?([0-9]*)", 1))
    return F.when(text.rlike(PLAIN_DECIMAL), whole.try_cast("int"))


def parse_local_timestamp(c, formats=CRASH_DATE_FORMATS) -> Column:
    """Parse text by the first layout that matches the whole (trimmed) text.

    Returns ``timestamp_ntz``: the wall-clock value, no time zone applied.
    Null, empty and unreadable text give null.  With the crash layouts the
    fields are taken from the text and assembled directly, so the session
    time zone (and its daylight-saving gaps) never touches the value; other
    layouts go through Spark's parser.
    """
    text = F.trim(_col(c))
    if tuple(formats) == CRASH_DATE_FORMATS:
        return F.coalesce(_us_12_hour(text), _iso(text, _ISO_SPACE, False), _iso(text, _ISO_T_MILLIS, True))
    parsed = F.coalesce(*[F.try_to_timestamp(text, F.lit(fmt)) for fmt in formats])
    return parsed.cast("timestamp_ntz")


def wall_clock(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as ``timestamp_ntz``, whatever the session's time zone; else null."""
    return _iso(_col(c), _ISO_SPACE, False)


def _part(text: Column, pattern: str, i: int) -> Column:
    return F.regexp_extract(text, pattern, i).try_cast("int")


def _us_12_hour(text: Column) -> Column:
    p = _US_12_HOUR
    hour12 = _part(text, p, 4)
    pm = F.upper(F.regexp_extract(text, p, 7)) == "PM"
    hour = F.when(hour12 == 12, 0).otherwise(hour12) + F.when(pm, 12).otherwise(0)
    ok = text.rlike(p) & hour12.between(1, 12)
    return F.when(ok, F.try_make_timestamp_ntz(_part(text, p, 3), _part(text, p, 1), _part(text, p, 2),
                                               hour, _part(text, p, 5), _part(text, p, 6)))


def _iso(text: Column, pattern: str, millis: bool) -> Column:
    thousandths = _part(text, pattern, 6) * 1000 + (_part(text, pattern, 7) if millis else F.lit(0))
    seconds = (thousandths.cast("decimal(16,6)") / 1000).try_cast("decimal(16,6)")
    return F.when(text.rlike(pattern), F.try_make_timestamp_ntz(
        _part(text, pattern, 1), _part(text, pattern, 2), _part(text, pattern, 3),
        _part(text, pattern, 4), _part(text, pattern, 5), seconds))


def utc_day(c) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / 86_400_000_000).cast("int"))


def wall_clock_micros(c) -> Column:
    """Microseconds of a timestamp without time zone since 1970, whatever the session's time zone."""
    second = (F.extract(F.lit("SECOND"), _col(c)) * 1_000_000).cast("bigint")
    return ((F.unix_date(_col(c).cast("date")).cast("bigint") * 24 + F.hour(_col(c))) * 60 + F.minute(_col(c))) * 60_000_000 + second


def utf8_text(c) -> Column:
    """Bytes as UTF-8 text; null when the bytes are null or not valid UTF-8."""
    return F.try_validate_utf8(_col(c).cast("string"))


def percent_text(c, decimals: int = 2) -> Column:
    """A fraction as a percentage string: 0.71234 -> '71.23%'; halves round away from zero."""
    scaled = F.round(_col(c).cast("decimal(38,18)") * 100, decimals).cast(f"decimal(38,{decimals})")
    return F.when(_col(c).isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(scaled.cast("string"), F.lit("%")))
