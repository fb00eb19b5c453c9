"""Time parsing and calendar arithmetic as Spark column expressions.

Everything here is expressed in UTC and computed from epoch arithmetic, so the
results do not depend on ``spark.sql.session.timeZone``. Only the display of a
``TIMESTAMP`` value (``show``/``collect``) follows the session time zone; jobs
in ``tidemark.plans`` pin the session to UTC for that reason.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event times are ISO-8601: date, 'T', time with an optional fraction, then 'Z' or a +hh:mm / -hh:mm offset.
ISO_INSTANT_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"

# Hourly archives are named yyyy-MM-dd-H: month and day zero-padded, the hour not (a padded hour is also read).
ARCHIVE_STEM_REGEX = r"^(\d{4}-\d{2}-\d{2})-(\d{1,2})$"
ARCHIVE_SUFFIX_REGEX = r"\.json(\.gz)?$"
ARCHIVE_NAME_FORMAT = "yyyy-MM-dd-H"

# The hour before the feed's first archive: the high-water mark of an empty ledger.
FEED_EPOCH_HOUR = datetime(2011, 2, 11, 23, tzinfo=timezone.utc)

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(x: Column, m: int) -> Column:
    """Integer floor division that is also right for negative values (instants before 1970)."""
    return F.floor((x - F.pmod(x, F.lit(m))) / F.lit(m))


def iso_instant(text: Column | str) -> Column:
    """Parse ISO-8601 text with a zone designator into a ``TIMESTAMP`` instant.

    Null for null, empty, blank or unreadable text and for impossible dates or times.
    Text without a zone is rejected rather than read in some local zone.
    """
    t = _col(text)
    return F.when(t.rlike(ISO_INSTANT_REGEX), F.try_to_timestamp(t, F.lit(ISO_INSTANT_FORMAT)))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(_floor_div(micros, MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """The start of the UTC hour containing an instant, as a ``TIMESTAMP``."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def hour_of_day(ts: Column | str) -> Column:
    """The UTC hour of day (0-23) of an instant."""
    return F.pmod(_floor_div(F.unix_micros(_col(ts)), MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_hours_between(earlier: Column | str, later: Column | str) -> Column:
    """Whole hours from one hour start to another (both ``TIMESTAMP``)."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return _floor_div(diff, MICROS_PER_HOUR).cast("long")


def hour_of(day: Column | str, hour: Column | str | int) -> Column:
    """The instant at ``hour`` o'clock UTC on ``day``."""
    h = F.lit(hour) if isinstance(hour, int) else _col(hour)
    return F.timestamp_seconds(F.unix_date(_col(day)).cast("long") * 86400 + h.cast("long") * 3600)


def month_start(day: Column | str) -> Column:
    return F.trunc(_col(day), "month")


def week_start(day: Column | str) -> Column:
    """The Monday on or before a date."""
    return F.trunc(_col(day), "week")


def quarter_start(day: Column | str) -> Column:
    return F.trunc(_col(day), "quarter")


def archive_stem(name: Column | str) -> Column:
    """Last path segment of an archive URL or file name, without ``.json.gz`` / ``.json``."""
    segment = F.substring_index(_col(name), "/", -1)
    return F.regexp_replace(segment, ARCHIVE_SUFFIX_REGEX, "")


def archive_hour(name: Column | str) -> Column:
    """The archive hour (``TIMESTAMP``, UTC) named by an archive URL or file name.

    The last path segment, minus ``.json.gz`` or ``.json``, must be ``yyyy-MM-dd-H`` with a
    valid calendar date and an hour from 0 to 23, padded or not. Anything else gives null.
    """
    stem = archive_stem(name)
    day = F.try_to_date(F.regexp_extract(stem, ARCHIVE_STEM_REGEX, 1), "yyyy-MM-dd")
    hour = F.regexp_extract(stem, ARCHIVE_STEM_REGEX, 2).try_cast("int")
    ok = stem.rlike(ARCHIVE_STEM_REGEX) & day.isNotNull() & hour.between(0, 23)
    return F.when(ok, hour_of(day, hour))


def landing_name(url: Column | str) -> Column:
    """The landing file name of an archive: the URL basename with one trailing ``.gz`` removed."""
    u = _col(url)
    return F.when(u != "", F.regexp_replace(F.substring_index(u, "/", -1), r"\.gz$", ""))


def hour_name(hour: Column | str) -> Column:
    """``yyyy-MM-dd-H`` for an hour: month and day padded, the hour not. UTC, whatever the session zone."""
    h = _col(hour)
    day = utc_date(h)
    hh = F.pmod(_floor_div(F.unix_micros(h), MICROS_PER_HOUR), F.lit(24)).cast("int")
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("-"), hh.cast("string"))


def archive_url(hour: Column | str, prefix: str, suffix: str = ".json.gz") -> Column:
    """Download URL of the archive for an hour, e.g. ``<prefix>2019-02-02-1.json.gz``."""
    return F.concat(F.lit(prefix), hour_name(hour), F.lit(suffix))


def day_glob(day: Column | str, root: str) -> Column:
    """Path glob selecting every hourly archive of a day, e.g. ``<root>2019-02-02*``."""
    return F.concat(F.lit(root), F.date_format(_col(day), "yyyy-MM-dd"), F.lit("*"))


def instant(value: datetime) -> Column:
    """A ``TIMESTAMP`` literal for an aware (or UTC-naive) Python datetime, independent of the session zone."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit(int(value.timestamp()) * 1_000_000 + value.microsecond))
