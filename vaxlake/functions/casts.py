"""Text-to-type casts for source fields.

Every cast returns NULL for text it cannot read instead of failing the job,
using Spark's ``try_`` functions, so ANSI mode can stay on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaxlake.schema import DATE_FIELDS, INT_FIELDS, LONG_FIELDS, TIMESTAMP_FIELDS

# Integer text: optional sign and digits, optionally followed by a '.' fraction
# that is dropped (so "034.0" reads as 34).
INTEGER_TEXT = r"^([+-]?[0-9]+)(\.[0-9]*)?\z"
# Decimal text for doubles: sign, digits, optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"
# ISO 8601 date or date-time with optional fraction and optional Z / +-hh:mm.
ISO_TIMESTAMP_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
# A yyyy-MM-dd date at the start of the text; anything after it is ignored.
ISO_DATE_PREFIX = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
# Month-first forms some source systems send.
US_DATE_TEXT = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
US_TIMESTAMP_TEXT = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _integer_part(c: Column | str) -> Column:
    # regexp_extract gives '' when the text does not match, which casts to NULL.
    return F.regexp_extract(F.trim(_col(c)), INTEGER_TEXT, 1)


def to_int(c: Column | str) -> Column:
    """32-bit integer; a fraction is dropped, anything else or overflow is NULL."""
    return _integer_part(c).try_cast("int")


def to_long(c: Column | str) -> Column:
    """64-bit integer; a fraction is dropped, anything else or overflow is NULL."""
    return _integer_part(c).try_cast("long")


def to_double(c: Column | str) -> Column:
    """Double from decimal text with optional fraction and exponent."""
    text = F.trim(_col(c))
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def to_timestamp_utc(c: Column | str) -> Column:
    """ISO 8601 text to a timestamp; offsets are applied, a bare date is midnight.

    Needs the session time zone set to UTC (see ``vaxlake.session.configure``)
    for texts without an offset to read as UTC. Impossible dates give NULL.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(ISO_TIMESTAMP_TEXT), text.try_cast("timestamp"))


def to_date_iso(c: Column | str) -> Column:
    """The yyyy-MM-dd date at the start of the text; other forms give NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(ISO_DATE_PREFIX),
                  F.regexp_extract(text, ISO_DATE_PREFIX, 1).try_cast("date"))


def parse_us_date(c: Column | str) -> Column:
    """MM/dd/yyyy, month first, the whole text; impossible dates give NULL."""
    text = _col(c)
    return F.when(text.rlike(US_DATE_TEXT), F.try_to_date(text, "MM/dd/yyyy"))


def parse_us_timestamp(c: Column | str) -> Column:
    """MM/dd/yyyy HH:mm:ss, month first, the whole text, read in the session zone."""
    text = _col(c)
    return F.when(text.rlike(US_TIMESTAMP_TEXT),
                  F.try_to_timestamp(text, F.lit("MM/dd/yyyy HH:mm:ss")))


CAST_MODES = {
    "int": to_int,
    "long": to_long,
    "double": to_double,
    "timestamp": to_timestamp_utc,
    "date": to_date_iso,
    "us_date": parse_us_date,
    "us_timestamp": parse_us_timestamp,
}


def cast_expression(mode: str, c: Column | str) -> Column:
    try:
        return CAST_MODES[mode](c)
    except KeyError:
        raise ValueError(f"unknown cast mode {mode!r}; expected one of {sorted(CAST_MODES)}") from None


def cast_columns(df: DataFrame, mode: str, *columns: str) -> DataFrame:
    """Replace each named column by its cast, in one projection."""
    if mode not in CAST_MODES:
        raise ValueError(f"unknown cast mode {mode!r}; expected one of {sorted(CAST_MODES)}")
    return df.withColumns({name: cast_expression(mode, F.col(f"`{name}`")) for name in columns})


def field_cast_mode(field: str) -> str | None:
    """The cast the silver table applies to a source field, or None for text."""
    if field in LONG_FIELDS:
        return "long"
    if field in INT_FIELDS:
        return "int"
    if field in TIMESTAMP_FIELDS:
        return "timestamp"
    if field in DATE_FIELDS:
        return "date"
    return None
