"""Strict typing of raw strings, as JVM-side column expressions.

Everything here is a built-in Spark expression, so it stays inside whole-stage
codegen and never fails a row: bad input becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A counter is an optional sign and decimal digits, with surrounding white space.
COUNTER_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"

# ASCII control characters that are not white space: 0x00-0x08, 0x0E-0x1F and DEL.
_CONTROL_CHARACTERS = "".join(chr(c) for c in [*range(0x00, 0x09), *range(0x0E, 0x20), 0x7F])

# Parse format of the only accepted publish-time form, YYYY-MM-DDTHH:MM:SSZ; 'X' reads
# the trailing 'Z' as offset zero, so the instant does not depend on the session time
# zone or its daylight-saving gaps.
PUBLISH_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1

MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_integer(c: str | Column, type_name: str = "int") -> Column:
    """Sign and digits within the range of ``type_name`` (int or bigint), else NULL.

    '12.7', '1e3', '', 'n/a' and out-of-range values give NULL. Spark's ``try_cast``
    accepts exactly this form, except that it also strips ASCII control characters
    (and DEL) around the number; strings holding one are rejected first with a plain
    character map, which is cheaper than a regular expression on every row.
    """
    c = _col(c)
    no_control = F.length(F.translate(c, _CONTROL_CHARACTERS, "")) == F.length(c)
    return F.when(no_control, c.try_cast(type_name))


def strict_number(c: str | Column) -> Column:
    """A digit string as a 38-digit decimal, for ordering counters of any size."""
    return F.regexp_extract(_col(c), COUNTER_PATTERN, 1).try_cast("decimal(38,0)")


def is_strict_integer(c: str | Column, type_name: str = "int") -> Column:
    """True when ``c`` types under :func:`strict_integer`; NULL input gives false."""
    return strict_integer(c, type_name).isNotNull()


def strict_utc_timestamp(c: str | Column) -> Column:
    """Parse exactly YYYY-MM-DDTHH:MM:SSZ as a UTC instant; anything else is NULL.

    Fractional seconds, numeric offsets, missing parts and impossible dates or
    times (Feb 30, second 60) give NULL. Only 20-character strings with 'T' and 'Z'
    in place reach the parser, whose fixed-width fields accept ASCII digits only.
    """
    c = _col(c)
    shape = (F.length(c) == 20) & (F.substring(c, 11, 1) == "T") & (F.substring(c, 20, 1) == "Z")
    return F.when(shape, F.try_to_timestamp(c, F.lit(PUBLISH_TIME_FORMAT)))


def default_zero(c: str | Column) -> Column:
    """The raw counter with NULL replaced by the string '0' (other text unchanged)."""
    return F.coalesce(_col(c), F.lit("0"))


def engagement_rate(likes: str | Column, comments: str | Column, views: str | Column) -> Column:
    """(likes + comments) / views as a double.

    The sum is widened to 64 bits first, so two counters near the 32-bit maximum
    do not overflow. NULL when views is 0 or any input is NULL; not rounded.
    """
    numerator = _col(likes).cast("long") + _col(comments).cast("long")
    return F.try_divide(numerator.cast("double"), _col(views).cast("double"))


def is_blank(c: str | Column) -> Column:
    """Non-NULL text that is empty or only white space."""
    return _col(c).rlike(r"^\s*$")


# A path segment 'run_date=YYYY-MM-DD' in a landed file path.
RUN_DATE_SEGMENT = r"(?:^|/)run_date=([0-9]{4}-[0-9]{2}-[0-9]{2})(?:/|$)"


def run_date_from_path(path: str | Column) -> Column:
    """The run date of a landed file path, NULL when absent or not a real date."""
    text = F.regexp_extract(_col(path), RUN_DATE_SEGMENT, 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar day of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))
