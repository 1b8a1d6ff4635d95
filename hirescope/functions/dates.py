"""Time helpers that do not depend on the session time zone.

Instants are turned into wall-clock `timestamp_ntz` values through their
epoch offset and `convert_timezone`, so the same job gives the same days
whatever `spark.sql.session.timeZone` the cluster runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirescope.functions.text import parse_int

BUSINESS_TZ = "Asia/Seoul"

# An ISO-8601 instant as the search API writes it: seconds precision, then one
# of the offsets +0900, +09:00 or Z.
ISO_INSTANT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2})(\+0900|\+09:00|Z)\z"

# Largest epoch second whose year still has four digits (9999-12-31 23:59:59 UTC).
_MAX_EPOCH = 253402300799


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def utc_wallclock(instant: Column) -> Column:
    """UTC wall-clock time of a `timestamp` instant, as `timestamp_ntz`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch_ntz())


def local_wallclock(instant: Column, tz: str = BUSINESS_TZ) -> Column:
    """Wall-clock time of an instant in `tz`, as `timestamp_ntz`."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wallclock(instant))


def snapshot_date(run_ts: Column, tz: str = BUSINESS_TZ) -> Column:
    """Local calendar day of a collection slot."""
    return F.to_date(local_wallclock(run_ts, tz))


def snapshot_hour(run_ts: Column, tz: str = BUSINESS_TZ) -> Column:
    """Local hour (0-23) of a collection slot."""
    return F.hour(local_wallclock(run_ts, tz)).cast("int")


def slot_instant(day: Column, hour: Column, tz: str = BUSINESS_TZ) -> Column:
    """The instant at which a slot's local day and hour begin."""
    zero = F.lit(0)
    return F.make_timestamp(F.year(day), F.month(day), F.dayofmonth(day), hour, zero, zero, F.lit(tz))


def epoch_to_iso(text: Column, tz: str = BUSINESS_TZ) -> Column:
    """Epoch-seconds text to `yyyy-MM-ddTHH:mm:ss+HH:MM` local time in `tz`.

    NULL when the text is not an integer or lies outside years 0001-9999.
    """
    secs = parse_int(text)
    in_range = secs.between(-62135596800, _MAX_EPOCH)
    utc = F.timestamp_add("SECOND", F.when(in_range, secs), _epoch_ntz())
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)
    offset = F.timestamp_diff("MINUTE", utc, local)
    sign = F.when(offset < 0, F.lit("-")).otherwise(F.lit("+"))
    hh = F.lpad((F.abs(offset) / 60).cast("int").cast("string"), 2, "0")
    mm = F.lpad((F.abs(offset) % 60).cast("string"), 2, "0")
    return F.concat(F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss"), sign, hh, F.lit(":"), mm)


def iso_to_local(text: Column, tz: str = BUSINESS_TZ) -> Column:
    """ISO instant text (offset +0900, +09:00 or Z) to wall-clock time in `tz`.

    NULL for any other shape and for impossible dates such as February 30th.
    """
    wall = F.regexp_extract(text, ISO_INSTANT, 1).try_cast("timestamp_ntz")
    offset = F.regexp_extract(text, ISO_INSTANT, 2)
    source = F.when(offset == "Z", F.lit("UTC")).otherwise(F.lit("+09:00"))
    return F.convert_timezone(source, F.lit(tz), wall)


def iso_to_date(text: Column, tz: str = BUSINESS_TZ) -> Column:
    """ISO instant text to its calendar day in `tz` (see `iso_to_local`)."""
    return F.to_date(iso_to_local(text, tz))


def is_iso_instant(text: Column) -> Column:
    """True when the text is a well-formed instant naming a real date-time."""
    return F.coalesce(iso_to_local(text, "UTC").isNotNull(), F.lit(False))


def week_start(day: Column) -> Column:
    """Monday on or before the given date."""
    return F.trunc(day, "week")


DATE_FOLDER = r"/([0-9]{4})/([0-9]{2})/([0-9]{2})/"


def date_from_path(path: Column) -> Column:
    """Day of the first `/YYYY/MM/DD/` folder in a file path; fails if none.

    Lets the mart read lakes laid out in dated folders rather than
    `key=value` partitions.
    """
    folder = F.regexp_extract(path, DATE_FOLDER, 0)
    day = F.make_date(
        F.regexp_extract(path, DATE_FOLDER, 1).cast("int"),
        F.regexp_extract(path, DATE_FOLDER, 2).cast("int"),
        F.regexp_extract(path, DATE_FOLDER, 3).cast("int"),
    )
    return F.when(folder != "", day).otherwise(
        F.raise_error(F.concat(F.lit("no /YYYY/MM/DD/ folder in path: "), path)).cast("date")
    )
