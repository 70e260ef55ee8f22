"""Column expressions for time text and record keys.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never depend on the session time zone.
"""

from __future__ import annotations

import zoneinfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted time spellings: date, `T` or space, hours and minutes, optional
# seconds with an optional fraction, and an optional zone suffix.
WALL_CLOCK_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?$"
)
ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})$"

# Names in the zone database that stand for no fixed zone.
NO_ZONES = {"Factory", "localtime"}


def wall_clock(text: Column) -> Column:
    """Parse time text into the wall-clock TIMESTAMP_NTZ it spells.

    A zone suffix is dropped without shifting the clock, so
    ``2025-03-16T23:00:00+07:00`` and ``2025-03-16T23:00:00Z`` both give
    ``2025-03-16 23:00:00``. Text that is not a valid date-time gives null.
    """
    bare = F.regexp_replace(F.regexp_replace(text, ZONE_SUFFIX, ""), "T", " ")
    return F.when(text.rlike(WALL_CLOCK_PATTERN), bare.try_cast("timestamp_ntz"))


def to_utc(text: Column, clock: Column, zone: Column) -> Column:
    """The UTC time of a wall clock, given the text it was read from and its zone's name.

    A zone suffix in the text (``Z`` or an offset) wins over the name. A name that is
    null or no IANA zone means UTC. Of a local time that a clock change repeats, the
    earlier instant counts; one that it skips is read with the offset before the change.
    The session time zone plays no part.
    """
    sign = F.when(F.substring(text, -6, 1) == "-", -1).otherwise(1)
    hours, minutes = F.substring(text, -5, 2).try_cast("int"), F.substring(text, -2, 2).try_cast("int")
    shifted = clock - F.make_dt_interval(F.lit(0), sign * hours, sign * minutes)
    # Names are few, so they go into the plan. Unknown ones would stop the conversion.
    known = F.when(zone.isin(*sorted(zoneinfo.available_timezones() - NO_ZONES)), zone).otherwise("UTC")
    local = F.convert_timezone(known, F.lit("UTC"), clock)
    return F.when(text.endswith("Z"), clock).when(text.rlike(ZONE_SUFFIX), shifted).otherwise(local)


def key_time_text(ts: Column) -> Column:
    """Render a TIMESTAMP_NTZ as ``YYYY-MM-DD HH:MM:SS``.

    A fractional second is padded to six digits. Casting an NTZ value to string
    is independent of the session time zone, unlike ``date_format``.
    """
    s = ts.cast("string")
    whole = F.substring_index(s, ".", 1)
    frac = F.substring_index(s, ".", -1)
    return F.when(
        F.instr(s, ".") > 0, F.concat(whole, F.lit("."), F.rpad(frac, 6, "0"))
    ).otherwise(s)


def key_text(ts: Column, area: Column, source: Column) -> Column:
    """Key text of a reading: time, area and source with no separators."""
    return F.concat(key_time_text(ts), area, source)


def record_id(ts: Column, area: Column, source: Column) -> Column:
    """Lower-case hex MD5 of the key text's UTF-8 bytes."""
    return F.md5(key_text(ts, area, source))
